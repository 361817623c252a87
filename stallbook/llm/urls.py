"""URL filtering against blocklists and allowlists of any size, using a sort-merge range join.

With its labels reversed, a host and all its subdomains share a prefix: ``net/example/`` for
``example.net``. Each rule therefore covers an interval of keys, and these intervals nest. Rules
and URLs are sorted together, then scanned in a single pass with a stack of the active rules.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import ColumnBatch, map_partitions, map_slices
from stallbook.llm.corpus import bounded_sample
from stallbook.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32
_PAGE_SCHEMA = "page_id long, url string, host string, path string"


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends before ``?`` or ``#``.
    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest match wins; ties go to the longer host, then to ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Every row is evaluated,
    including duplicates and rows with a null id. A rule with a null path matches every path. Rules
    with a null or empty host, or a verdict other than ``allow`` or ``block``, are ignored. Either
    input may be empty. Other columns are ignored.

    Only the range boundaries are broadcast, and a task holds only the rules for the current URL's
    host and parent domains. URLs are salted, so a skewed host can span multiple partitions.
    """
    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    urls = pages.select(
        # The salt contains no slash, so it cannot move a key into another rule's interval.
        F.concat(_reversed_host_key(host), F.hex(F.hash("page_id", "url"))).alias(
            "key"
        ),
        F.col("page_id").cast("long"),
        "url",
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    rules = rules.select(
        _reversed_host_key(_ascii_lower(F.col("host"))).alias("key"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )

    bounds = _range_bounds(urls)
    assign_ranges = partial(_assign_ranges, bounds=bounds)
    urls_and_rules = urls.unionByName(rules, allowMissingColumns=True)
    with_ranges = map_slices(
        urls_and_rules,
        assign_ranges,
        f"key string, {_PAGE_SCHEMA}, verdict string, range int",
    )
    sorted_df = with_ranges.repartitionById(
        len(bounds) + 1, "range"
    ).sortWithinPartitions("key", "verdict")
    apply_rules = partial(_apply_rules, default=default)
    return map_partitions(
        sorted_df, apply_rules, f"{_PAGE_SCHEMA}, rule string, verdict string"
    )


class _HostRules:
    """Path rules for a single host. A later rule for the same path overwrites the earlier one."""

    def __init__(self, key: str) -> None:
        self.key = key
        self._host = ".".join(reversed(key[:-1].split("/")))
        self._verdicts: dict[str, str] = {}
        self._lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self._verdicts[path] = verdict
        self._lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for prefix in (path[:length] for length in self._lengths):
            if prefix in self._verdicts:
                yield self._host + prefix, self._verdicts[prefix]


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def _range_bounds(urls: DataFrame) -> list[str]:
    max_samples = get_shuffle_partitions(urls.sparkSession) * _SAMPLES_PER_RANGE
    keys = sorted(
        row.key
        for row in bounded_sample(urls.select("key"), "key", max_samples).collect()
    )
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _assign_ranges(batch: pa.RecordBatch, bounds: list[str]) -> ColumnBatch:
    """Assign each URL to its key's range, and replicate each rule to every range it overlaps."""
    row_indices, range_ids = [], []
    is_rule = batch["verdict"].is_valid().to_pylist()
    for row_index, key in enumerate(batch["key"].to_pylist()):
        # "0" is the character after "/", so this sorts after every key with the rule's prefix.
        end_key = key[:-1] + "0" if is_rule[row_index] else key
        overlapping_ranges = range(
            bisect_right(bounds, key), bisect_right(bounds, end_key) + 1
        )
        row_indices += [row_index] * len(overlapping_ranges)
        range_ids += overlapping_ranges
    return {
        **dict(zip(batch.column_names, batch.take(row_indices).columns)),
        "range": range_ids,
    }


def _apply_rules(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[ColumnBatch]:
    stack: list[_HostRules] = []
    for batch in batches:
        decisions = []
        for key, path, verdict in zip(
            *(batch[c].to_pylist() for c in ("key", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    rule for host in reversed(stack) for rule in host.fitting(path)
                )
                decisions.append(
                    max(matches, key=lambda m: len(m[0]), default=(None, default))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null())
        yield {
            **dict(zip(urls.column_names, urls.columns)),
            "rule": [rule for rule, _ in decisions],
            "verdict": [verdict for _, verdict in decisions],
        }
