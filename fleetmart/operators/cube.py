"""OLAP operations on cubes: tables with one row per combination of dimension values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    grouping,
    lit,
    when,
)

from fleetmart.functions.columns import (
    ColumnOrName,
    all_of,
    first_matching_label,
    alias_columns,
    zero_if_null,
)
from fleetmart.operators.constraints import REJECT_REASON, accepted, flag_rejects
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.sets import union_all

GRAND_TOTAL = "all"


class CubeError(ValueError):
    """Raised when a cube operation would produce incorrect totals."""


@dataclass(frozen=True)
class Cube:
    """A DataFrame of ``cells`` keyed by ``dimensions``. Every other column is a measure.

    Measures listed in ``non_additive``, such as rates and distinct counts, are never summed.
    """

    cells: DataFrame
    dimensions: Sequence[str]
    non_additive: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        dimensions: Mapping[str, ColumnOrName],
        measures: Mapping[str, Column],
    ) -> "Cube":
        """Aggregate ``df`` into a cube."""
        return cls(
            df.groupBy(*alias_columns(dimensions)).agg(*alias_columns(measures)),
            list(dimensions),
        )

    @property
    def measures(self) -> list[str]:
        """The names of the non-dimension columns."""
        return [name for name in self.cells.columns if name not in self.dimensions]

    def sums(self, measures: Sequence[str] | None = None) -> list[Column]:
        """Return sum expressions for ``measures`` (all by default). Null sums become 0."""
        measures = self.measures if measures is None else measures
        invalid_measures = [name for name in measures if name in self.non_additive]
        if invalid_measures:
            raise CubeError(
                f"cannot sum non-additive measures: {', '.join(invalid_measures)}"
            )
        dtypes = dict(self.cells.dtypes)
        return [
            zero_if_null(F.sum(name)).cast(dtypes[name]).alias(name)
            for name in measures
        ]


def slice_dice(
    df: DataFrame, conditions: Sequence[Column], columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Filter to the rows matching all conditions, then select, rename and derive ``columns``."""
    return df.filter(all_of(conditions)).select(alias_columns(columns))


def drill_across(*cubes: Cube) -> Cube:
    """Merge cubes on their shared dimensions. A cube's measures are null where it has no cell.

    The cells are unioned and grouped once instead of being joined pairwise, so null dimension
    values match across cubes.
    """
    dimensions = list(cubes[0].dimensions)
    if any(set(cube.dimensions) != set(dimensions) for cube in cubes):
        raise CubeError(
            f"dimensions differ: {[list(cube.dimensions) for cube in cubes]}"
        )
    measures = [name for cube in cubes for name in cube.measures]
    if len(set(measures)) < len(measures):
        raise CubeError(f"cubes repeat a measure: {measures}")
    grouped = union_all(cube.cells for cube in cubes).groupBy(*dimensions)
    return Cube(
        grouped.agg(*[F.max(name).alias(name) for name in measures]),
        dimensions,
        [name for cube in cubes for name in cube.non_additive],
    )


def roll_up(
    cube: Cube, hierarchy: Mapping[str, str], measures: Sequence[str] | None = None
) -> DataFrame:
    """Compute totals at every level of ``hierarchy``.

    ``hierarchy`` maps level names to columns, coarsest first. The ``grain`` column holds each
    row's level, which distinguishes a rolled-up null from a null dimension value. The grand total
    is included even when the cube is empty.
    """
    columns = list(hierarchy.values())
    grouping_sets = [columns[:depth] for depth in range(1, len(columns) + 1)]
    grain = first_matching_label(
        {level: grouping(hierarchy[level]) == 0 for level in reversed(hierarchy)}
    )
    sums = cube.sums(measures)
    subtotals = cube.cells.groupingSets(grouping_sets, *columns).agg(
        grain.alias("grain"), *sums
    )
    grand_total = cube.cells.agg(*sums)
    totals = union_all([subtotals, grand_total.withColumn("grain", lit(GRAND_TOTAL))])
    return totals.select("grain", *columns, *grand_total.columns)


def build_lattice(
    cube: Cube,
    dimensions: Sequence[str],
    distinct_counts: Mapping[str, str] | None = None,
    subsets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Compute totals for all subsets of ``dimensions``, or only for the given ``subsets``.

    ``rolled_up`` is a bitmask with a bit set for each rolled-up dimension, the first dimension
    being the most significant. ``distinct_counts`` maps output column names to additional
    dimensions whose distinct values are counted.
    """
    count_exprs = {
        name: count_distinct(column) for name, column in (distinct_counts or {}).items()
    }
    cells = cube.cells
    grouped = (
        cells.groupingSets(subsets, *dimensions) if subsets else cells.cube(*dimensions)
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    totals = grouped.agg(grouping_id, *cube.sums(), *alias_columns(count_exprs))
    return totals.select("rolled_up", *dimensions, *cube.measures, *count_exprs)


def add_rolled_up_cells(
    cells: DataFrame, dimensions: Sequence[str], dimension: str
) -> DataFrame:
    """Add the cells that roll up ``dimension`` to a lattice in which every cell is grouped by it.

    All measures must be additive over that dimension.
    """
    dimension_bit = 1 << list(reversed(dimensions)).index(dimension)
    exploded = cells.withColumn("_bit", explode(lit([0, dimension_bit]))).withColumns(
        {
            "rolled_up": col("rolled_up") + col("_bit"),
            dimension: when(col("_bit") == 0, col(dimension)),
        }
    )
    cube = Cube(exploded.drop("_bit"), ["rolled_up", *dimensions])
    return cube.cells.groupBy(*cube.dimensions).agg(*cube.sums())


def change_base(
    cube: Cube, mapping: DataFrame, old_key: str, new_key: str
) -> tuple[Cube, DataFrame]:
    """Re-key a cube from dimension ``old_key`` to ``new_key`` wherever ``mapping`` is one-to-one.

    Returns the re-keyed cube and the rejected cells with their ``reject_reason``. Cells are never
    merged or duplicated.
    """
    key_pairs = mapping.select(old_key, new_key).dropna().distinct()
    source_counts = key_pairs.groupBy(new_key).agg(count("*").alias("_owners"))
    mapping_stats = (
        lookup_join(key_pairs, source_counts, new_key)
        .groupBy(old_key)
        .agg(
            *alias_columns(
                {
                    new_key: F.min(new_key),
                    "_targets": count("*"),
                    "_owners": F.max("_owners"),
                }
            )
        )
    )
    reject_conditions = {
        "no_mapping": col(new_key).isNull(),
        "several_targets": col("_targets") > 1,
        "shared_target": col("_owners") > 1,
    }
    flagged = flag_rejects(
        lookup_join(cube.cells, mapping_stats, old_key, "left"), reject_conditions
    )
    dimensions = [new_key if name == old_key else name for name in cube.dimensions]
    rekeyed = accepted(flagged).select(*dimensions, *cube.measures)
    rejected = flagged.dropna(subset=[REJECT_REASON]).select(
        *cube.cells.columns, REJECT_REASON
    )
    return replace(cube, cells=rekeyed, dimensions=dimensions), rejected
