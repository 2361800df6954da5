"""Upsert table rows by ``id``, skipping those that are unchanged."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.json_values import parse_json


@dataclass(frozen=True)
class UpsertSpec:
    """The fields that a job manages in an upsert. Only these are compared and updated.

    Fields also listed in ``json_fields`` are compared as parsed JSON.
    """

    fields: Sequence[str]
    json_fields: Sequence[str] = ()

    def _comparable(self) -> Column:
        def hash_json(name: str) -> Column:
            return F.unhex(F.sha2(F.to_json(parse_json(F.col(name))), 256)).alias(name)

        values = (
            hash_json(name) if name in self.json_fields else name
            for name in self.fields
        )
        return F.struct(*values)

    def plan(self, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        """Return the source rows with an ``action`` column: ``create``, ``update`` or ``skip``."""
        existing_df = target_df.select("id", self._comparable().alias("_held"))
        field_matches = (
            F.col("_held")[name].eqNullSafe(F.col("_wanted")[name])
            for name in self.fields
        )
        action = (
            F.when(F.col("_held").isNull(), "create")
            .when(reduce(operator.and_, field_matches), "skip")
            .otherwise("update")
        )
        joined_df = source_df.withColumn("_wanted", self._comparable()).join(
            existing_df, "id", "left"
        )
        return joined_df.select(*source_df.columns, action.alias("action"))

    def apply(
        self, plan: DataFrame, target_df: DataFrame, on_create: Mapping[str, Column]
    ) -> DataFrame:
        """Return the target with the plan applied. Only new rows get the ``on_create`` values."""
        updates_df = plan.where("action = 'update'").select(
            "id", F.struct(*self.fields).alias("_new")
        )
        new_values = F.col("_new")
        updated_df = target_df.join(updates_df, "id", "left").withColumns(
            {
                name: F.when(new_values.isNull(), F.col(name)).otherwise(
                    new_values[name]
                )
                for name in self.fields
            }
        )
        inserts_df = plan.where("action = 'create'").select(
            "id",
            *self.fields,
            *(value.alias(name) for name, value in on_create.items())
        )
        return updated_df.drop("_new").unionByName(inserts_df, allowMissingColumns=True)
