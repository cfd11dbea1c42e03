"""Entity tables, their one-to-many relationships, and features derived from related entities."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from tallyforge.functions.numeric import finite_or_null
from tallyforge.operators.columns import filter_not_null, other_columns
from tallyforge.operators.joins import lookup_join
from tallyforge.reporting import require_no_violations

STATISTICS = ("sum", "mean", "min", "max", "std")


class Entity(NamedTuple):
    """A table with primary key `key`. The key is optional for a table without children."""

    table: DataFrame
    key: str | None = None


class Relationship(NamedTuple):
    """A relationship in which `foreign_key` in `child` references the primary key of `parent`."""

    child: str
    foreign_key: str
    parent: str


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive a parent table from the distinct values of `columns`, excluding rows with nulls."""
    return filter_not_null(df, columns).select(*columns).distinct()


def validate_primary_keys(entities: Mapping[str, Entity]) -> None:
    """Raise `DataError` if any entity has a null or duplicate primary key."""
    violations = [
        table.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(col(key).isNull() | (col("_rows") > 1))
        .select(lit(name).alias("entity"), col(key).cast("string").alias("key"))
        for name, (table, key) in entities.items()
        if key
    ]
    require_no_violations(reduce(DataFrame.union, violations), "Null or repeated keys")


def validate_foreign_keys(
    entities: Mapping[str, Entity], relationships: Sequence[Relationship]
) -> None:
    """Raise `DataError` if any non-null foreign key has no matching parent row."""
    orphans = []
    for child, foreign_key, parent in relationships:
        parent_keys = entities[parent].table.select(
            col(entities[parent].key).alias(foreign_key)
        )
        referenced_keys = distinct_keys(entities[child].table, [foreign_key])
        orphans.append(
            referenced_keys.join(parent_keys, foreign_key, "left_anti").select(
                lit(f"{child}.{foreign_key}").alias("link"),
                col(foreign_key).cast("string").alias("key"),
            )
        )
    if orphans:
        require_no_violations(reduce(DataFrame.union, orphans), "Keys without a parent")


def join_ancestor_features(
    entities: Mapping[str, Entity], relationships: Sequence[Relationship], target: str
) -> DataFrame:
    """Left-join the attributes of all ancestors onto `target`, as `<parent>__<column>`.

    Rows with a null or unmatched foreign key are kept, with null attributes. Parents with only a
    key column are not joined. Null or duplicate primary keys raise `DataError`.
    """
    if len({(rel.child, rel.parent) for rel in relationships}) < len(relationships):
        raise ValueError("List a parent under two names to link it to one child twice.")

    def join_ancestors(name: str, descendants: tuple[str, ...]) -> DataFrame:
        if name in descendants:
            raise ValueError(
                f"The links form a cycle: {' -> '.join([*descendants, name])}."
            )
        df = entities[name].table
        for _, foreign_key, parent_name in (
            rel for rel in relationships if rel.child == name
        ):
            parent_df = join_ancestors(parent_name, (*descendants, name))
            key = entities[parent_name].key
            attributes = other_columns(parent_df, key)
            feature_cols = [f"{parent_name}__{attribute}" for attribute in attributes]
            if feature_cols:
                lookup = parent_df.select(key, *attributes).toDF(
                    foreign_key, *feature_cols
                )
                df = lookup_join(df, lookup, [foreign_key]).select(
                    *df.columns, *feature_cols
                )
        return df

    validate_primary_keys(entities)
    return join_ancestors(target, ())


def aggregate_features(
    entities: Mapping[str, Entity],
    relationships: Sequence[Relationship],
    target: str,
    value_cols: Mapping[str, Sequence[str]],
    statistics: Sequence[str] = STATISTICS,
) -> DataFrame:
    """Compute descendant row counts and `statistics` of `value_cols` for each key of `target`.

    `value_cols` lists columns per entity; non-finite values are ignored. The result has
    `<entity>__count` and `<entity>__<column>_<statistic>`. Intermediate entities also get
    `<column>_total`, the sum over each row's descendants. With no values, sums are 0 and other
    statistics null. Orphan rows are excluded. Null or duplicate primary keys raise `DataError`.

    Each table is pre-aggregated to one row per parent before joining, so no join has a hot key.
    """
    if unknown := set(statistics) - set(STATISTICS):
        raise ValueError(f"Unknown statistics: {sorted(unknown)}.")
    visited = [target]

    def aggregate_descendants(
        name: str,
    ) -> tuple[DataFrame, list[str], list[tuple[str, str]]]:
        """Return entity `name` joined to its descendants' counts and moments, plus their names."""
        df, key = entities[name]
        count_cols, measures = [], []
        for child, foreign_key, _ in (
            rel for rel in relationships if rel.parent == name
        ):
            if child in visited:
                raise ValueError(
                    f"The entity {child!r} is linked to {target!r} more than once."
                )
            visited.append(child)
            child_df, child_count_cols, child_measures = aggregate_descendants(child)
            moments = {
                (child, column): _moments(finite_or_null(column))
                for column in value_cols.get(child, ())
            }
            moments |= {
                measure: _merged_moments(col("__".join(measure)))
                for measure in child_measures
            }
            moments |= {
                (child, f"{column}_total"): _moments(
                    _statistic_from_moments(f"{entity}__{column}", "sum")
                )
                for entity, column in child_measures
                if column in value_cols.get(entity, ())
            }
            summary = child_df.groupBy(col(foreign_key).alias(key)).agg(
                F.count("*").alias(f"{child}__count"),
                *(F.sum(count_col).alias(count_col) for count_col in child_count_cols),
                *(expr.alias("__".join(measure)) for measure, expr in moments.items()),
            )
            df = df.join(summary, key, "left")
            count_cols += [f"{child}__count", *child_count_cols]
            measures += moments
        return df, count_cols, measures

    validate_primary_keys(entities)
    df, count_cols, measures = aggregate_descendants(target)
    moment_cols = map("__".join, measures)
    return df.select(
        entities[target].key,
        *(zeroifnull(count_col).alias(count_col) for count_col in count_cols),
        *(
            _statistic_from_moments(name, stat).alias(f"{name}_{stat}")
            for name in moment_cols
            for stat in statistics
        ),
    )


def _moments(value: Column) -> Column:
    value = value.cast("double")
    m2 = var_pop(value) * F.count(value)
    return _moments_struct(F.count(value), F.sum(value), F.min(value), F.max(value), m2)


def _merged_moments(partial: Column) -> Column:
    """Merge partial moments. Between-group M2 uses covariances to avoid cancellation error."""
    count = F.sum(partial["count"])
    total = F.sum(partial["sum"])
    means = try_divide(partial["sum"], partial["count"])
    between_groups = covar_pop(partial["sum"], means)
    between_groups -= try_divide(total, count) * covar_pop(partial["count"], means)
    m2 = F.sum(partial["scatter"]) + greatest(between_groups * F.count(means), lit(0.0))
    return _moments_struct(
        count, total, F.min(partial["min"]), F.max(partial["max"]), m2
    )


def _moments_struct(*fields: Column) -> Column:
    names = ("count", "sum", "min", "max", "scatter")
    return struct([field.alias(name) for field, name in zip(fields, names)])


def _statistic_from_moments(moments_col: str, stat: str) -> Column:
    moments = col(moments_col)
    derived = {
        "sum": zeroifnull(moments["sum"]),
        "mean": try_divide(moments["sum"], moments["count"]),
        "std": sqrt(try_divide(moments["scatter"], moments["count"] - 1)),
    }
    return derived.get(stat, moments[stat])
