"""Upsert by natural key, implemented with joins on plain DataFrames."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import any_of, is_key_complete
from stallbook.functions.periods import timestamp_literal
from stallbook.operators.ids import assign_surrogate_ids
from stallbook.operators.joins import (
    DIGEST_COLUMN,
    flag_bloom_matches,
    lookup_join,
    with_digest,
)
from stallbook.session import Materialise


class OnMatch(StrEnum):
    """How a stored row is updated when an incoming row matches its key."""

    # Overwrite the values and the load timestamp, even if nothing has changed.
    RESTAMP = "restamp"
    # Overwrite the values and the load timestamp only if at least one value differs.
    CHANGES_ONLY = "changes-only"
    # As above, but only if the incoming row ranks higher, so load order does not matter.
    ADVANCE_ONLY = "advance-only"


@dataclass(frozen=True)
class MergeRule:
    """How the rows of one table are identified and updated.

    ``rank`` builds a struct that orders rows with the same key; the highest takes precedence. Its
    fields include the ``values`` to update and the ``notes``: auxiliary columns persisted only so
    that a stored row can be ranked again. A change to those does not update the load timestamp.
    """

    id: str
    key: tuple[str, ...]
    values: tuple[str, ...]
    notes: tuple[str, ...]
    rank: Callable[[], Column]


def merge(
    stored: DataFrame,
    incoming: DataFrame,
    rule: MergeRule,
    *,
    on_match: OnMatch,
    run_time: datetime,
    last_id: int,
    keep: Materialise | None = None,
) -> DataFrame:
    """Upsert the top-ranked ``incoming`` row for each complete key into ``stored``.

    Every matching stored row is updated and keeps its id; each new key is inserted once, with an id
    above ``last_id``. Returns the ``inserted`` and ``matched`` rows. ``changed`` flags rows whose
    values changed, and ``altered`` flags rows modified in any way, which need to be written.

    When both sides are large, passing ``keep`` to materialise the join saves half of the shuffles.
    """
    key = list(rule.key)
    update_cols = (*rule.values, *rule.notes)
    if keep:
        matched, unmatched = _match_mostly_unique(stored, incoming, rule, keep)
    else:
        matched, unmatched = _match(stored, incoming, rule)
    best = F.col("best")

    should_replace = (
        best > rule.rank() if on_match is OnMatch.ADVANCE_ONLY else best != rule.rank()
    )
    values_differ = any_of(~best[name].eqNullSafe(F.col(name)) for name in rule.values)
    altered_by_mode = {
        OnMatch.RESTAMP: should_replace
        | (F.col("load_dttm") != timestamp_literal(run_time)),
        OnMatch.CHANGES_ONLY: values_differ,
        OnMatch.ADVANCE_ONLY: should_replace,
    }
    updated = matched.withColumns(
        {
            "inserted": F.lit(False),
            "matched": F.lit(True),
            "replaced": should_replace,
            "changed": should_replace & values_differ,
            "altered": altered_by_mode[on_match],
        }
    )
    needs_timestamp = F.col("matched" if on_match is OnMatch.RESTAMP else "changed")
    updated = updated.withColumns(
        {
            name: F.when(F.col("replaced"), best[name]).otherwise(F.col(name))
            for name in update_cols
        }
        | {
            "load_dttm": F.when(needs_timestamp, timestamp_literal(run_time)).otherwise(
                F.col("load_dttm")
            )
        }
    )

    inserted = assign_surrogate_ids(unmatched, key, rule.id, last_id).withColumns(
        {name: best[name] for name in update_cols}
        | {"load_dttm": timestamp_literal(run_time), "altered": F.lit(True)}
        | {"inserted": F.lit(True), "matched": F.lit(False), "changed": F.lit(False)}
    )
    columns = [*stored.columns, "inserted", "matched", "changed", "altered"]
    return updated.select(*columns).unionByName(inserted.select(*columns))


def _select_best_per_key(incoming: DataFrame, rule: MergeRule) -> DataFrame:
    by_key = incoming.filter(is_key_complete(rule.key)).groupBy(*rule.key)
    return by_key.agg(F.max(rule.rank()).alias("best"))


def _match(
    stored: DataFrame, incoming: DataFrame, rule: MergeRule
) -> tuple[DataFrame, DataFrame]:
    """Return stored rows joined to their ``best`` incoming row, and the best row per new key."""
    key = list(rule.key)
    best_per_key = _select_best_per_key(incoming, rule)
    # Use an outer join because Spark would push an anti join below the deduplication, where a hot
    # key still has all its rows. This also lets both branches reuse one shuffle of best_per_key.
    stored_keys = with_digest(stored, key).groupBy(DIGEST_COLUMN, *key).count()
    unmatched = with_digest(best_per_key, key).join(
        stored_keys, [DIGEST_COLUMN, *key], "left"
    )
    unmatched = unmatched.filter(F.col("count").isNull()).select(*key, "best")
    return lookup_join(stored, best_per_key, key), unmatched


def _match_mostly_unique(
    stored: DataFrame, incoming: DataFrame, rule: MergeRule, keep: Materialise
) -> tuple[DataFrame, DataFrame]:
    """Return the same result as :func:`_match`, calling it only for possibly duplicate stored keys.

    The remaining keys cannot be skewed, so one outer join finds both their matches and new keys.
    """
    key = list(rule.key)
    duplicate_digests = (
        with_digest(stored, key)
        .groupBy(DIGEST_COLUMN)
        .count()
        .filter(F.col("count") > 1)
    )
    duplicate_digests = keep(duplicate_digests.select(DIGEST_COLUMN))
    target, source = (
        flag_bloom_matches(df, key, duplicate_digests, "_shared")
        for df in (stored, incoming)
    )
    matched, unmatched = _match(
        target.filter("_shared"), source.filter("_shared"), rule
    )
    best_per_key = _select_best_per_key(source.filter("not _shared"), rule)
    joined = keep(best_per_key.join(target.filter("not _shared"), key, "left"))
    is_new = F.col("_shared").isNull()
    return (
        matched.unionByName(joined.filter(~is_new)),
        unmatched.unionByName(joined.filter(is_new).select(*key, "best")),
    )
