"""Join to two lookups on different keys while shuffling the input rows only once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.operators.lookup import enrich
from coursemill.operators.skew import POSITION_COLUMN, HotKeys, add_position_by_keys
from coursemill.operators.stack import union_by_name

_SALT_COLUMN = "_part"


@dataclass(frozen=True)
class PartitionedLookup:
    """A lookup partitioned by its join key, with the rows of ``hot`` keys replicated per salt.

    Duplicate keys are allowed, but the rows of each key must fit in one task.
    """

    rows: DataFrame
    on: Mapping[str, str]
    hot: HotKeys
    partitions: int | None

    @classmethod
    def of(
        cls,
        lookup: DataFrame,
        on: Mapping[str, str],
        hot_keys: HotKeys,
        num_partitions: int | None = None,
    ) -> PartitionedLookup:
        """Partition a lookup by its join keys; ``on`` maps the input's key columns to the lookup's."""
        keys = list(on.values())
        lookup = lookup.where(all_not_null(*keys)).drop(POSITION_COLUMN)
        if hot_keys.parts:
            lookup = lookup.withColumn(
                _SALT_COLUMN, F.explode(hot_keys.all_salts(keys))
            )
            keys.append(_SALT_COLUMN)
        return cls(
            _repartition_by_keys(lookup, keys, num_partitions),
            on,
            hot_keys,
            num_partitions,
        )

    @contextmanager
    def kept(self) -> Iterator[PartitionedLookup]:
        """Persist a lookup with a fixed number of ``partitions``, so joins don't reshuffle it."""
        self.rows.persist()
        try:
            # Joins can rely on the partitioning only once the cache is materialized.
            self.rows.count()
            yield self
        finally:
            self.rows.unpersist()

    def join(
        self,
        df: DataFrame,
        other_lookup: DataFrame,
        other_keys: Sequence[str],
        other_hot_keys: HotKeys,
    ) -> DataFrame:
        """Left-join ``df`` to this lookup and to ``other_lookup``, which must have unique keys.

        ``df`` must have ``POSITION_COLUMN``. Only its distinct keys are joined to the other lookup.
        The matches are shuffled with ``df`` into this lookup's partitions, where they sort first
        and their values are forward-filled into the rows with the same keys.
        """
        on = dict(self.on)
        if self.hot.parts:
            df = df.withColumn(
                _SALT_COLUMN, self.hot.row_salt(list(on), POSITION_COLUMN)
            )
            on[_SALT_COLUMN] = _SALT_COLUMN
        distinct_keys = add_position_by_keys(
            df.select(*on, *other_keys).distinct(), *on
        )
        matches = enrich(
            distinct_keys, other_lookup, other_keys, "inner", other_hot_keys
        )
        combined = union_by_name([df, matches.withColumn("_found", F.lit(True))]).drop(
            POSITION_COLUMN
        )
        key_window = Window.partitionBy(*on, *other_keys).orderBy(
            F.desc_nulls_last("_found")
        )
        fill_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        value_columns = (
            name for name in other_lookup.columns if name not in other_keys
        )
        values = {name: F.first(name).over(fill_window) for name in value_columns}
        filled = (
            _repartition_by_keys(combined, on, self.partitions)
            .withColumns(values)
            .where("_found IS NULL")
        )
        return enrich(filled, self.rows, on, even=True).drop("_found", _SALT_COLUMN)


def _repartition_by_keys(
    df: DataFrame, keys: Iterable[str], num_partitions: int | None
) -> DataFrame:
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
