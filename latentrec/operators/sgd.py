"""Train both factor tables with SGD, using the frozen or alternating schedule."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame

from latentrec.operators.alternation import Epoch, alternate, factor_table, model_after
from latentrec.operators.descent import SgdReducer, SgdSettings, Trial, run_sgd
from latentrec.operators.exchange import Layout
from latentrec.operators.factors import materialize_model, with_vectors
from latentrec.operators.histories import Histories, VectorSource
from latentrec.operators.reduction import reduce_both_sides
from latentrec.schema import SIDES, Factors, Side
from latentrec.session import run_in_parallel, will_be_broadcast


def train_side(
    ratings: DataFrame,
    side: Side,
    settings: SgdSettings,
    start: Factors | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Lazily train one side's vectors against the other side's initial vectors."""
    own, other = (
        VectorSource(start and start.of(s), settings.seed) for s in (side, side.other)
    )
    trained = run_sgd(Histories(ratings, side, layout), settings, own, other)
    return factor_table(trained, settings.rank)


def plan_frozen(
    ratings: DataFrame,
    settings: SgdSettings,
    start: Factors | None = None,
    layout: Layout | None = None,
) -> Factors:
    """Build partly lazy factor tables with the frozen schedule, for a caller about to write them.

    Each side trains against the other's initial vectors, so all passes share one shuffle and an
    id's result depends only on its own ratings. Ids missing from ``start`` are initialized from
    the seed.
    """
    layout = layout or Layout.of(ratings)
    if start is None:
        trained = reduce_both_sides(
            ratings, SgdReducer([Trial(settings)]), settings.seed, layout
        )
        return Factors(
            *(factor_table(shards, settings.rank) for shards in trained), settings.rank
        )
    users, items = run_in_parallel(
        ratings.sparkSession,
        lambda side: train_side(ratings, side, settings, start, layout),
        SIDES,
    )
    return Factors(users, items, settings.rank)


def fit_frozen(
    ratings: DataFrame, settings: SgdSettings, start: Factors | None = None
) -> Factors:
    """Train eagerly with the frozen schedule and materialize the model for reuse."""
    return materialize_model(plan_frozen(ratings, settings, start))


def single_pass(
    ratings: DataFrame, model: Factors, side: Side, settings: SgdSettings
) -> DataFrame:
    """Run one SGD pass for ``side`` over the ratings that have both vectors in ``model``.

    A small model is broadcast-joined to the ratings. Joining a large one would shuffle and sort
    vectors with every rating, so instead only the ratings are sorted, and each block receives each
    vector once.
    """
    pass_settings = replace(settings, rank=model.rank, passes=1)
    layout = Layout.of(ratings)
    own, other = (VectorSource(model.of(s)) for s in (side, side.other))
    if all(will_be_broadcast(model.of(s)) for s in SIDES):
        ratings = with_vectors(ratings, model, "inner")
        own = VectorSource()
        other = VectorSource()
    return run_sgd(Histories(ratings, side, layout), pass_settings, own, other).table()


def alternating_epochs(
    ratings: DataFrame,
    settings: SgdSettings,
    start: Factors | None = None,
    layout: Layout | None = None,
    held_out: DataFrame | None = None,
) -> Iterator[Epoch]:
    """Yield epochs of one user pass followed by one movie pass; see :func:`alternate`."""
    reducer = SgdReducer([Trial(replace(settings, passes=1))])
    return alternate(ratings, reducer, settings.seed, start, layout, held_out)


def fit_alternating(
    ratings: DataFrame, settings: SgdSettings, start: Factors | None = None
) -> Factors:
    """Train for ``settings.passes`` alternating epochs and materialize the model."""
    epochs = alternating_epochs(ratings, settings, start)
    return materialize_model(model_after(settings.passes, epochs))
