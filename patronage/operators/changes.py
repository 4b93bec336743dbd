"""Row-level diffs between two versions of a table.

Each diff row holds the ``change`` type (``added``, ``removed`` or ``changed``), the key columns if
any, the number of ``copies``, and the full ``before`` and ``after`` rows as structs. Comparisons
are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns, quoted, row_hash
from patronage.functions.frames import (
    lookup_join,
    materialize,
    with_observation,
    union_by_name,
)

KINDS = ("added", "removed", "changed")
# Bit flags marking which table versions contain rows for a group.
_BEFORE, _AFTER = 1, 2


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Diff two tables on a key, which must be unique and non-null."""
    before, after = _align_columns(before, after)
    change_type_expr = (
        "IF(before IS NULL, 'added', IF(after IS NULL, 'removed', 'changed'))"
    )
    return (
        before.selectExpr(*key, "struct(*) AS before")
        .join(after.selectExpr(*key, "struct(*) AS after"), list(key), "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            f"{change_type_expr} AS change", *key, "1L AS copies", "before", "after"
        )
    )


def by_content(
    before: DataFrame, after: DataFrame, group: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Diff two tables without a key, counting the copies of each distinct row added or removed.

    The tables are first compared by a checksum for each value of ``group``, such as the invoice, so
    only rows in differing groups are shuffled. If the tables are partitioned by ``partition_by``,
    the second scan of each table reads only the partitions where it has a differing group.
    """
    group_keys = {
        "part": F.hash(F.struct(*map(quoted, partition_by))),
        "group": F.hash(quoted(group)),
    }

    def to_signed_rows(df: DataFrame, sign: int) -> DataFrame:
        hash_expr = f"bigint({row_hash(*df.columns)})"
        return df.select(
            *aliased_columns(
                row="struct(*)", hash=hash_expr, sign=F.lit(sign), **group_keys
            )
        )

    before, after = map(to_signed_rows, _align_columns(before, after), (-1, 1))
    differing_groups, partition_hashes = _find_differing_groups(
        union_by_name([before, after])
    )
    before = before.filter(F.col("part").isin(partition_hashes["before"]))
    after = after.filter(F.col("part").isin(partition_hashes["after"]))
    return (
        lookup_join(
            union_by_name([before, after]),
            differing_groups,
            list(group_keys),
            "left_semi",
        )
        .groupBy("row")
        .agg(*aliased_columns(gained="sum(sign)"))
        .filter("gained <> 0")
        .selectExpr(
            "IF(gained > 0, 'added', 'removed') AS change",
            "abs(gained) AS copies",
            "IF(gained < 0, row, NULL) AS before",
            "IF(gained > 0, row, NULL) AS after",
        )
    )


def build_change_count_exprs() -> dict[str, str]:
    """Build the aggregate expressions that count rows for each change type."""
    return {kind: f"nvl(sum(IF(change = '{kind}', copies, 0)), 0)" for kind in KINDS}


def _find_differing_groups(
    signed_rows: DataFrame,
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Return the groups whose checksums differ, and their partition hashes in each version."""
    # Two integer sums use half the memory of one decimal sum and are much faster. They can overflow
    # only if a row has over two billion copies.
    checksum_deltas = signed_rows.groupBy("part", "group").agg(
        *aliased_columns(
            high=f"sum(sign * (hash DIV {2**32}))",
            low=f"sum(sign * (hash % {2**32}))",
            versions=f"bit_or(IF(sign < 0, {_BEFORE}, {_AFTER}))",
        )
    )
    differing_groups, observation = with_observation(
        checksum_deltas.filter("high <> 0 OR low <> 0"),
        before=f"collect_set(IF(versions = {_AFTER}, NULL, part))",
        after=f"collect_set(IF(versions = {_BEFORE}, NULL, part))",
    )
    return materialize(differing_groups.select("part", "group")), observation.get


def _align_columns(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align both versions to the same schema, filling missing columns with nulls."""
    return union_by_name([before, after.limit(0)]), union_by_name(
        [before.limit(0), after]
    )
