"""Filter low-quality text by comparing its distributions with a per-language reference.

Each text is described by two histograms: character classes, and the language's most common words.
Each is compared with the reference using the Jensen-Shannon distance, which ranges from 0 for
identical distributions to 1 for disjoint ones.
"""

import math
import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latentrec.llm.buffers import IS_SPACE, Texts, iter_chunks, make_struct_array
from latentrec.llm.documents import (
    apply_in_chunks,
    settle,
    flatten_struct,
    temp_column_name,
    sanitize_utf8,
)

CHARACTER_CLASSES = "letter capital digit space punctuation markup sign other".split()
MARKUP = "#*$%&|<>"
MAX_LANGUAGES = 10_000

# Maps the first letter of a Unicode general category to a character class.
_CATEGORY_CLASSES = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "sign",
}
_WORD_STRIP_CHARS = string.punctuation + "¡¿«»„“”‘’…"
_REPEAT_NGRAM_SIZE = 3
# A text is heavily duplicated if it exceeds both this row count and this fraction of all rows.
_MASS_COPIES, _MASS_SHARE = 8, 0.001
_ASSESSMENT_TYPE = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,"
    " n_repeat_words: bigint, base_failed: boolean, kept: boolean, char_distance: double,"
    " word_distance: double>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules (word count and repeated n-gram fraction) apply first.

    Short texts deviate from any reference by chance, so both distance thresholds are relaxed as
    texts get shorter: the word threshold by the expected sampling error, and the character
    threshold by the effect of ``spare_chars`` unusual characters, enough for an address or a
    serial number.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_char_distance: float = 0.15
    max_word_distance: float = 0.25
    spare_chars: int = 80
    common_words: int = 32
    min_reference_docs: int = 10


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions of character classes and common words.

    The last entry of ``word_shares`` covers all words that are not in ``words``.
    """

    lang: str
    char_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Add text quality metrics and the ``base_failed`` and ``kept`` flags to every row.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (markup characters), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one), ``n_repeat_words`` (words in repeated trigrams), ``char_distance`` and
    ``word_distance``.

    ``references`` are learned from ``docs`` unless given. A text whose ``lang`` is null, or whose
    word distribution is far from that language's, is compared with the nearest reference, so valid
    text is not dropped because of a wrong label or a long quotation. If a language has no
    reference, the distances are null and only the base rules apply. A null text has no words and
    fails the base rules.
    """
    temp_col = temp_column_name("assessment")
    return flatten_struct(
        docs.withColumn(temp_col, _build_assessment_column(docs, rules, references)),
        temp_col,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return the rows that :func:`assess_quality` flags as ``kept``."""
    return docs.where(_build_assessment_column(docs, rules, references)["kept"])


def learn_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Compute each language's reference from all of its documents that pass the base rules.

    Each character class uses its median share, which is robust to outliers. A heavily duplicated
    text is counted once per language, since its duplicates could otherwise dominate the reference.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, batch["text"], 4 << 20):
                yield from _TextMetrics(chunk["text"], rules).tallies(chunk["lang"])

    labeled_df = _deduplicate_frequent_texts(docs).where(F.isnotnull("lang"))
    labeled_df = labeled_df.select(
        F.col("lang").cast("string"), sanitize_utf8().alias("text")
    )
    keys = ["lang", "word", "char_class", "share"]
    schema = "lang string, word string, char_class bigint, share double, count bigint"
    counts_df = (
        labeled_df.mapInArrow(count_features, schema)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )
    counts_df = settle(counts_df, "tallies")

    def collect_sorted(key: str, value: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(key, value)))[value]

    char_shares_df = (
        counts_df.where(F.isnotnull("char_class"))
        .groupBy("lang", "char_class")
        .agg(
            F.expr("percentile(share, 0.5, count) AS share"),
            F.sum("count").alias("docs"),
        )
        .where(F.col("docs") >= rules.min_reference_docs)
        .groupBy("lang")
        .agg(collect_sorted("char_class", "share").alias("char_shares"))
    )
    word_counts_df = counts_df.where(F.isnotnull("word"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = (
        word_counts_df.where("word != ''")
        .withColumn("rank", rank)
        .where(F.col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(
            collect_sorted("rank", "word").alias("words"),
            collect_sorted("rank", "count").alias("counts"),
        )
    )
    totals_df = word_counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    rows = (
        char_shares_df.join(top_words_df, "lang")
        .join(totals_df, "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it holds no languages"
        )
    return [
        LanguageReference(
            lang, shares, words, [n / total for n in (*counts, total - sum(counts))]
        )
        for lang, shares, words, counts, total in sorted(rows)
    ]


def _deduplicate_frequent_texts(docs: DataFrame) -> DataFrame:
    texts_df = docs.select("lang", "text", F.xxhash64("text").alias("hash"))
    threshold = max(_MASS_COPIES, _MASS_SHARE * texts_df.count())
    # Safe to broadcast: at most 1 / _MASS_SHARE texts can exceed the threshold.
    frequent_df = F.broadcast(
        texts_df.groupBy("hash").count().where(F.col("count") > threshold)
    )
    deduplicated_df = texts_df.join(frequent_df, "hash", "left_semi").distinct()
    return texts_df.join(frequent_df, "hash", "left_anti").union(deduplicated_df)


def jensen_shannon(counts: np.ndarray, reference: Sequence[float]) -> np.ndarray:
    """Return the Jensen-Shannon distance between each row of ``counts`` and ``reference``.

    No row may be all zeros.
    """

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / counts.sum(axis=1, keepdims=True)
    expected = np.divide(reference, sum(reference))
    return np.sqrt(
        (
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2
        ).clip(0)
    )


def _build_assessment_column(
    docs: DataFrame, rules: QualityRules, references: Sequence[LanguageReference] | None
) -> Column:
    references = learn_references(docs, rules) if references is None else references

    def assess_batch(texts: pa.Array, langs: pa.Array) -> pa.StructArray:
        metrics = _TextMetrics(texts, rules)
        class_counts = dict(zip(CHARACTER_CLASSES, metrics.char_counts.T.copy()))
        n_chars = metrics.char_counts.sum(axis=1)
        char_distance, word_distance = metrics.distances(langs, references, rules)
        char_tolerance = rules.spare_chars / 2 / n_chars.clip(1)
        word_tolerance = (
            rules.common_words / (8 * math.log(2)) / metrics.n_words.clip(1)
        )
        is_outlier = char_distance**2 > rules.max_char_distance**2 + char_tolerance
        is_outlier |= word_distance**2 > rules.max_word_distance**2 + word_tolerance
        return make_struct_array(
            n_words=metrics.n_words,
            word_chars=n_chars - class_counts["space"],
            n_symbols=class_counts["markup"],
            n_dup_lines=np.int64(
                [*map(_count_duplicate_lines, metrics.texts.to_arrow().to_pylist())]
            ),
            n_repeat_words=metrics.n_repeat_words,
            base_failed=~metrics.is_sound,
            kept=metrics.is_sound & ~is_outlier,
            char_distance=pa.array(char_distance, from_pandas=True),
            word_distance=pa.array(word_distance, from_pandas=True),
        )

    return apply_in_chunks(
        assess_batch, _ASSESSMENT_TYPE, sanitize_utf8(), F.col("lang").cast("string")
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if character in string.whitespace:
        name = "space"
    elif character in MARKUP:
        name = "markup"
    else:
        name = (
            "capital"
            if category == "Lu"
            else _CATEGORY_CLASSES.get(category[0], "other")
        )
    return CHARACTER_CLASSES.index(name)


def _codes(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer codes starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class _TextMetrics:
    """Character and word counts used by the quality rules, for a few megabytes of texts."""

    def __init__(self, column: pa.Array, rules: QualityRules):
        self.texts = Texts.of(column)
        word_spans, words = self.texts.words(~IS_SPACE)
        words = words.to_arrow(pa.string()).dictionary_encode()
        self._owners = word_spans.owners
        self._codes = words.indices.to_numpy()
        self._bare_words = pc.utf8_lower(
            pc.utf8_trim(words.dictionary, _WORD_STRIP_CHARS)
        )
        self.char_counts = self._count_characters()
        self.n_words = self.texts.count(self._owners)
        self.n_repeat_words = self.texts.count(self._owners[self._in_repeated_phrase()])
        self.is_sound = self.n_words >= max(1, rules.min_words)
        self.is_sound &= self.n_repeat_words <= rules.max_repeat_share * self.n_words

    def _count_characters(self) -> np.ndarray:
        """Count each text's characters by class.

        Only the leading UTF-8 byte is counted; continuation bytes go to a discarded extra class.
        """
        data = self.texts.data
        n_classes = len(CHARACTER_CLASSES)
        class_by_byte = np.uint8(
            [_character_class(chr(byte)) for byte in range(128)] + [n_classes] * 128
        )
        classes = class_by_byte[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        code_points = pa.array(code_points).dictionary_encode()
        code_point_classes = np.uint8(
            [_character_class(chr(cp)) for cp in code_points.dictionary.tolist()]
        )
        classes[non_ascii[data[non_ascii] >= 0xC0]] = code_point_classes[
            code_points.indices.to_numpy()
        ]
        classes_per_text = np.split(classes, self.texts.offsets[1:-1])
        return np.array(
            [
                np.bincount(ids, minlength=n_classes + 1)[:n_classes]
                for ids in classes_per_text
            ]
        )

    def _in_repeated_phrase(self) -> np.ndarray:
        last_offset = _REPEAT_NGRAM_SIZE - 1
        n_distinct = len(self._bare_words)
        starts = np.flatnonzero(
            self._owners[:-last_offset] == self._owners[last_offset:]
        )
        ngram_ids = self._owners[starts]
        for offset in range(_REPEAT_NGRAM_SIZE):
            if (int(ngram_ids.max(initial=0)) + 1) * n_distinct >= 1 << 63:
                ngram_ids = _codes(ngram_ids)
            ngram_ids = ngram_ids * n_distinct + self._codes[starts + offset]
        ngram_ids = _codes(ngram_ids)
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(self._owners), bool)
        is_covered[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
        return is_covered

    def tallies(self, langs: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield per-language word counts and class shares for texts that pass the base rules."""
        for lang in langs.unique():
            mask = self.is_sound & np.asarray(pc.equal(langs, lang))
            counts = np.bincount(self._codes[mask[self._owners]])
            used_codes = np.flatnonzero(counts)
            yield _build_count_batch(
                lang, counts[used_codes], word=self._bare_words.take(used_codes)
            )
            char_counts = self.char_counts[mask]
            shares = (
                (char_counts / char_counts.sum(axis=1, keepdims=True)).round(4).ravel()
            )
            classes = np.tile(np.arange(len(CHARACTER_CLASSES)), len(char_counts))
            yield _build_count_batch(
                lang, np.ones_like(classes), char_class=classes, share=shares
            )

    def distances(
        self,
        langs: pa.Array,
        references: Sequence[LanguageReference],
        rules: QualityRules,
    ) -> np.ndarray:
        """Return the character and word distances of each text.

        Both are NaN if the text fails the base rules or has no reference.
        """
        distances = np.full((2, len(self.texts)), np.nan)
        for reference in references:
            lang_mask = self.is_sound & np.asarray(
                pc.equal(langs, reference.lang).fill_null(False)
            )
            if lang_mask.any():
                distances[:, lang_mask] = self._from_nearest(lang_mask, [reference])
        exceeds_threshold = distances[1] > rules.max_word_distance
        needs_fallback = self.is_sound & (
            exceeds_threshold | np.asarray(langs.is_null())
        )
        if references and needs_fallback.any():
            distances[:, needs_fallback] = self._from_nearest(
                needs_fallback, references
            )
        return distances

    def _from_nearest(
        self, mask: np.ndarray, references: Sequence[LanguageReference]
    ) -> np.ndarray:
        """Return both distances from each selected text to its nearest reference by word distance."""
        text_indices = np.repeat(np.arange(mask.sum()), self.n_words[mask])
        codes = self._codes[mask[self._owners]]
        is_used = np.bincount(codes) > 0
        words = self._bare_words.take(is_used.nonzero()[0])
        codes = (is_used.cumsum() - 1)[codes]
        nearest = np.full((2, mask.sum()), np.inf)
        for reference in references:
            # The last bin counts all out-of-vocabulary words.
            n_bins = len(reference.word_shares)
            bins = pc.index_in(words, pa.array(reference.words, pa.string())).fill_null(
                n_bins - 1
            )
            flat_indices = text_indices * n_bins + bins.to_numpy()[codes]
            counts = np.bincount(flat_indices, minlength=mask.sum() * n_bins).reshape(
                -1, n_bins
            )
            char_distance = jensen_shannon(
                self.char_counts[mask], reference.char_shares
            )
            distances = np.stack(
                [char_distance, jensen_shannon(counts, reference.word_shares)]
            )
            nearest = np.where(distances[1] < nearest[1], distances, nearest)
        return nearest


def _build_count_batch(lang: pa.Scalar, counts: np.ndarray, **keys) -> pa.RecordBatch:
    key_types = {"word": pa.string(), "char_class": pa.int64(), "share": pa.float64()}
    null_columns = {
        name: pa.nulls(len(counts), dtype) for name, dtype in key_types.items()
    }
    return pa.record_batch(
        {"lang": pa.repeat(lang, len(counts)), **null_columns | keys, "count": counts}
    )
