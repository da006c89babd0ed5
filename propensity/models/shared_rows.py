"""Training rows packed once and shared by multiple fits, each with its own preprocessor.

Level lookup and row packing cost about as much as all the passes of a fit. Rows are therefore
stored with raw numeric values and integer level codes, and each pass imputes and scales on read.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from propensity.functions import cells
from propensity.functions.codegen import without_whole_stage_codegen
from propensity.functions.literals import position_in
from propensity.models.design import DesignMatrix, assign_slots, encode, encoded_names
from propensity.models.objective import Recoding, pack_groups
from propensity.models.preparation import Preparation, Term

# A task holds all of a file's blocks in memory at once, roughly 10 MB at this setting.
_BLOCKS_PER_FILE = 128


@dataclass(frozen=True)
class SharedRows:
    """Raw rows and their packed blocks, both with a group column. ``layout`` covers all levels."""

    rows: DataFrame
    blocks: DataFrame
    layout: Preparation

    @classmethod
    def write(
        cls, df: DataFrame, layout: Preparation, group_col: str, path: str
    ) -> "SharedRows":
        """Write blocks partitioned by the integer ``group_col``. Wide features are unsupported."""
        feature_exprs = [
            coalesce(cells.number(name), lit(np.nan)) for name in layout.scales
        ]
        for name, (levels, _) in layout.vocabularies.items():
            level_index = position_in(cells.text(name), levels)
            feature_exprs.append(coalesce(level_index, lit(0)))
        encoded_cols = encoded_names(layout)
        encoded_df = df.select(
            without_whole_stage_codegen(col("label").cast("int")).alias("label"),
            *(expr.alias(name) for expr, name in zip(feature_exprs, encoded_cols)),
            group_col,
        )
        # One sort key is much faster than two, so combine the group with a hash of label and levels.
        row_hash = pmod(xxhash64("label", *encoded_cols[len(layout.scales) :]), 2**32)
        sorted_df = encoded_df.sortWithinPartitions(
            col(group_col).cast("long") * 2**32 + row_hash
        )
        blocks_df = sorted_df.mapInArrow(pack_groups, f"block binary, {group_col} int")
        blocks_df.write.option("maxRecordsPerFile", _BLOCKS_PER_FILE).partitionBy(
            group_col
        ).parquet(path)
        return cls(
            df, df.sparkSession.read.schema(blocks_df.schema).parquet(path), layout
        )

    def where(self, condition: Column) -> "SharedRows":
        """Filter the rows and blocks by a condition on the group column."""
        return replace(
            self, rows=self.rows.where(condition), blocks=self.blocks.where(condition)
        )

    def design(self, preprocessor: Preparation) -> DesignMatrix:
        """Build the design matrix for a preprocessor using some or all of the layout's features."""
        encoded_cols = dict(zip(self.layout.spans, encoded_names(self.layout)))
        term_numbers = {term: i for i, term in enumerate(preprocessor.terms, start=1)}
        scales = {
            encoded_cols[name]: tuple(scale)
            for name, scale in preprocessor.scales.items()
        }
        term_lookups = {}
        for name, (_, mode) in preprocessor.vocabularies.items():
            levels_by_code = (mode, *self.layout.vocabularies[name].levels)
            term_lookups[encoded_cols[name]] = np.array(
                [term_numbers.get(Term(name, level), 0) for level in levels_by_code]
            )
        slots = assign_slots(encode(self.rows, preprocessor), preprocessor)
        n_partitions = self.blocks.rdd.getNumPartitions()
        return DesignMatrix(
            self.blocks,
            n_partitions,
            preprocessor,
            slots,
            Recoding(scales, term_lookups).unpack,
        )
