"""Repair conversations so that each is an optional system turn followed by user/assistant turn pairs.

Spark detects each turn's defects and applies the edits. The lookup tables that choose the edits receive only one symbol
per turn. A conversation too long for one row is split into segments, each summarized by its effect on every cost
vector. Chaining these summaries lets each segment be repaired independently, with the same result as an unsplit repair.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    isnotnull,
    isnull,
    left,
    lit,
    posexplode_outer,
    right,
    rtrim,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from shelfrank.functions.binding import let
from shelfrank.kernels.arrays import to_matrix
from shelfrank.llm.kernels.edit_tables import (
    END_SYMBOL,
    ROLE_INITIALS,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    EditTables,
)
from shelfrank.llm.tables import apply_session_defaults, text_or_empty
from shelfrank.operators.partitioning import skew_aware_join, add_distributed_rank
from shelfrank.session import PlanThreshold
from shelfrank.sources.store import Scratch

MAX_SEGMENT_TURNS = PlanThreshold("spark.shelfrank.segment.maxTurns", 512)
DEFECT_TYPES = ("blank", "duplicate", "truncated")

_COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_EDIT_TYPE = pa.struct({"edit": pa.string(), "role": pa.string(), "index": pa.int32()})
_REPAIR_TYPE = pa.struct({"cost": pa.int64(), "edits": pa.list_(_EDIT_TYPE)})
_SUMMARY_TYPE = pa.struct(
    {"vectors": pa.list_(pa.int32()), "exits": pa.list_(pa.int8())}
)


class ConversationRepair:
    """Minimum-cost repair of each conversation in `turns_df` (conv_id, turn, role, text).

    Turns are ordered by turn (nulls first), then role and text. Roles are matched on their first letter. Each turn
    gets at most one defect, in order of precedence: blank, duplicate (same role and text as an earlier turn), truncated
    (does not end in one of `.!?`). Blank and duplicate turns are deleted. Other turns are kept, relabeled or deleted,
    and empty turns are inserted, to minimize the total under `costs`. Ties are broken alphabetically by edit code.

    A null text is blank. A null role is treated as empty and is never valid. Repeated rows are duplicates. Rows with a
    null conv_id form one conversation. Texts and conversations may have any length. Other columns are ignored. Empty
    input gives empty output, except that every conv_id in `expected` is reported even if it has no turns.
    """

    def __init__(
        self,
        turns_df: DataFrame,
        costs: EditCosts = EditCosts(),
        expected: DataFrame | None = None,
    ):
        spark = apply_session_defaults(turns_df).sparkSession
        self._tables = EditTables(costs)
        scratch = Scratch(spark, frees_shuffles=True)
        conversation = struct("conv_id").alias("conversation")
        role = text_or_empty("role").alias("role")
        text = text_or_empty().alias("text")
        normalized_df = turns_df.select(
            conversation, col("turn").cast("long"), role, text
        )
        turn_counts_df = normalized_df.groupBy("conversation").count()
        long_keys_df = scratch.keep(
            turn_counts_df.where(col("count") > MAX_SEGMENT_TURNS.of(spark)).select(
                "conversation"
            )
        )

        short_df, self._parts = normalized_df, None
        if expected is not None:
            short_df = short_df.unionByName(
                expected.select(conversation), allowMissingColumns=True
            )
        if not long_keys_df.isEmpty():
            short_df = skew_aware_join(
                short_df, long_keys_df, ["conversation"], "turn", "anti"
            )
            segments_df = _split_into_segments(
                skew_aware_join(
                    normalized_df, long_keys_df, ["conversation"], "turn", "semi"
                ),
                scratch,
            )
            self._parts = self._edited(
                segments_df.join(
                    scratch.keep(self._borders(segments_df)),
                    ["conversation", "segment"],
                )
            )
        null_turn = lit(None).cast("struct<turn: long, role: string>")
        boundary_cols = {
            "state": lit(START),
            "after": lit(END_SYMBOL),
            "closes": lit(True),
            "previous": null_turn,
        }
        unsplit_df = _collect_turns(
            short_df.withColumn("is_seen", lit(False)), "conversation"
        )
        self._wholes = self._edited(
            unsplit_df.withColumns({"segment": lit(0).cast("long"), **boundary_cols})
        )

    def edits(self) -> DataFrame:
        """Return (conv_id, step, edit, fault, turn, role, text) for every turn and insertion, with the repaired role.

        Steps increase within a conversation but are not consecutive. Inserted turns have a null turn number.
        """
        segments_df = (
            self._wholes if self._parts is None else self._wholes.union(self._parts)
        )
        steps_df = segments_df.select(
            "conv_id", "segment", posexplode_outer("steps")
        ).where(isnotnull("pos"))
        return steps_df.select(
            "conv_id", (shiftleft("segment", 32) + col("pos")).alias("step"), "col.*"
        )

    def repaired(self) -> DataFrame:
        """Return the repaired conversations as (conv_id, step, role, text)."""
        return (
            self.edits()
            .where(col("edit") != "D")
            .select("conv_id", "step", "role", "text")
        )

    def report(self) -> DataFrame:
        """Return per conv_id: `gaps` (missing turn numbers, null on 64-bit overflow), the count of each defect,
        `illegal` role transitions, the repair's `cost` and `audit`, and the SHA-256 of the repaired `role:text` lines.

        SHA-256 digests cannot be merged, so the segments of a long conversation are streamed through a single task.
        """
        reports_df = _build_segment_reports(self._wholes).withColumn(
            "repaired_sha256", sha2(text_or_empty("lines"), 256)
        )
        reports_df = reports_df.drop("segment", "lines")
        if self._parts is not None:
            schema = reports_df.schema.toNullable()
            sorted_df = (
                _build_segment_reports(self._parts)
                .repartition("conv_id")
                .sortWithinPartitions("conv_id", "segment")
            )
            reports_df = reports_df.union(
                sorted_df.mapInArrow(
                    lambda batches: _merge_segment_reports(
                        batches, to_arrow_schema(schema)
                    ),
                    schema,
                )
            )
        return reports_df.withColumn("gaps", col("gaps").try_cast("long"))

    def _borders(self, segments_df: DataFrame) -> DataFrame:
        """Compute each segment's boundary conditions: entry state, following cost vector and preceding turn."""
        tables = self._tables

        @arrow_udf(from_arrow_type(_SUMMARY_TYPE))
        def summarize_segments(symbols: pa.Array) -> pa.Array:
            summaries = map(tables.summary, symbols.to_pylist())
            return pa.array(
                [
                    (vectors.tolist(), exits.ravel().tolist())
                    for vectors, exits in summaries
                ],
                _SUMMARY_TYPE,
            )

        def chain_summaries(summaries: pa.Table) -> pa.Table:
            summaries = summaries.sort_by("segment")
            vectors = to_matrix(summaries["vectors"], int)
            exits = to_matrix(summaries["exits"], int)
            after, states = [END_SYMBOL], [START]
            for vector_map in vectors[:0:-1]:
                after.append(vector_map[after[-1]])
            after.reverse()
            for exit_states, vector in zip(exits[:-1], after):
                states.append(exit_states[vector * len(STATES) + states[-1]])
            previous = pa.chunked_array(
                [
                    pa.nulls(1, summaries["previous"].type),
                    *summaries["previous"][:-1].chunks,
                ]
            )
            state_cols = {
                "state": pa.array(states, pa.int32()),
                "after": pa.array(after, pa.int32()),
            }
            keys = {name: summaries[name] for name in ("conversation", "segment")}
            return pa.table(
                {
                    **keys,
                    "previous": previous,
                    **state_cols,
                    "closes": [*[False] * (len(summaries) - 1), True],
                }
            )

        last_turn = (
            element_at("turns", -1).dropFields("text", "fault").alias("previous")
        )
        last_turns_df = segments_df.select("conversation", "segment", last_turn)
        schema = last_turns_df.withColumns(
            {"state": lit(0), "after": lit(0), "closes": lit(True)}
        ).schema.toNullable()
        summaries_df = segments_df.select(
            "conversation",
            "segment",
            last_turn,
            summarize_segments(_encode_turn_symbols()).alias("summary"),
        )
        return (
            summaries_df.select(*last_turns_df.columns, "summary.*")
            .groupBy("conversation")
            .applyInArrow(chain_summaries, schema)
        )

    def _edited(self, segments_df: DataFrame) -> DataFrame:
        tables = self._tables

        def repair_segment(*segment: object) -> tuple:
            (cost, edits), indexes = tables.repair(*segment), count()
            return cost, [
                (edit, role, None if edit == "I" else next(indexes))
                for edit, role in edits
            ]

        @arrow_udf(from_arrow_type(_REPAIR_TYPE))
        def repair_segments(
            symbols: pa.Array, state: pa.Array, after: pa.Array, is_last: pa.Array
        ) -> pa.Array:
            return pa.array(
                map(
                    repair_segment,
                    *(
                        column.to_pylist()
                        for column in (symbols, state, after, is_last)
                    ),
                ),
                _REPAIR_TYPE,
            )

        def build_step(edit: Column) -> Column:
            turn = get("turns", edit["index"])
            fields = {
                "edit": edit["edit"],
                "fault": turn["fault"],
                "turn": turn["turn"],
            }
            fields |= {
                "role": coalesce(edit["role"], turn["role"]),
                "text": coalesce(turn["text"], lit("")),
            }
            return struct(*(field.alias(name) for name, field in fields.items()))

        repaired_df = segments_df.withColumn(
            "repair",
            repair_segments(_encode_turn_symbols(), "state", "after", "closes"),
        )
        steps = transform("repair.edits", build_step).alias("steps")
        return repaired_df.select(
            "conversation.conv_id", "segment", "previous", "turns", "repair.cost", steps
        )


def _split_into_segments(turns_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Split long conversations into materialized segments. Ranking and duplicate detection are distributed."""
    with Scratch(turns_df.sparkSession, frees_shuffles=True) as temp_scratch:
        ranked_df = add_distributed_rank(
            turns_df, "conversation", ["turn", "role", "text"], "rank", temp_scratch
        )
        digest = unhex(sha2("text", 256)).alias("digest")
        ranked_df = ranked_df.withColumn(
            "saying", struct("conversation", "role", digest)
        )
        first_ranks_df = temp_scratch.keep(
            ranked_df.groupBy("saying").agg(F.min("rank").alias("first"))
        )
        segment = expr(f"rank div {MAX_SEGMENT_TURNS.of(turns_df.sparkSession)}")
        flagged_df = skew_aware_join(
            ranked_df, first_ranks_df, ["saying"], "rank", "inner"
        )
        flagged_df = flagged_df.withColumns(
            {"is_seen": col("rank") > col("first"), "segment": segment}
        )
        return scratch.keep(_collect_turns(flagged_df, "conversation", "segment"))


def _collect_turns(turns_df: DataFrame, *keys: str) -> DataFrame:
    """Collect sorted `turns` (turn, role, text, fault) per key. Null-text rows are placeholders and add no turn."""

    def add_defects(turns: Column) -> Column:
        def classify_turns(dedup_keys: Column) -> Column:
            def classify_turn(turn: Column, index: Column) -> Column:
                is_duplicate = turn["is_seen"] | (
                    array_position(dedup_keys, get(dedup_keys, index)) <= index
                )
                last_char = right(rtrim(turn["text"], lit(string.whitespace)), lit(1))
                return turn.dropFields("is_seen").withField(
                    "fault",
                    let(last_char, lambda char: _classify_defect(char, is_duplicate)),
                )

            return transform(turns, classify_turn)

        return let(
            transform(turns, lambda turn: turn.dropFields("turn", "is_seen")),
            classify_turns,
        )

    turn = when(isnotnull("text"), struct("turn", "role", "text", "is_seen"))
    return turns_df.groupBy(*keys).agg(
        let(sort_array(collect_list(turn)), add_defects).alias("turns")
    )


def _classify_defect(last_char: Column, is_duplicate: Column) -> Column:
    return (
        when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )


def _encode_turn_symbols() -> Column:
    def encode_turn(turn: Column) -> Column:
        role_code = 2 * array_position(
            lit(list(ROLE_INITIALS)), left(turn["role"], lit(1))
        )
        return (
            when(isnull(turn["fault"]), role_code)
            .when(turn["fault"] == "truncated", role_code + 1)
            .otherwise(UNUSABLE)
        )

    return transform("turns", encode_turn).cast("array<tinyint>")


def _build_segment_reports(segments_df: DataFrame) -> DataFrame:
    """Build a partial report per segment, including its repaired `lines` (null if there are none)."""

    def count_gaps(turn_numbers: Column) -> Column:
        span = array_max(turn_numbers).cast("decimal(20)") - array_min(turn_numbers) + 1
        return coalesce(span - size(turn_numbers), lit(0))

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        previous_role = coalesce(get("turns", index - 1)["role"], "previous.role")
        return ~concat(left(previous_role, lit(1)), left(turn["role"], lit(1))).isin(
            *_VALID_ROLE_TRANSITIONS
        )

    def count_defects(defect_type: str) -> Column:
        return size(F.filter("turns.fault", lambda defect: defect == defect_type))

    turn_numbers = array_distinct(
        array_compact(array_append("turns.turn", col("previous.turn")))
    )
    retained_steps = F.filter("steps", lambda step: step["edit"] != "D")
    lines = array_join(
        transform(
            retained_steps, lambda step: concat(step["role"], lit(":"), step["text"])
        ),
        "\n",
    )
    return segments_df.select(
        "conv_id",
        "segment",
        let(turn_numbers, count_gaps).alias("gaps"),
        *(
            count_defects(defect_type).cast("long").alias(defect_type)
            for defect_type in DEFECT_TYPES
        ),
        size(F.filter("turns", is_illegal_transition)).cast("long").alias("illegal"),
        "cost",
        array_join("steps.edit", "").alias("audit"),
        let(lines, lambda text: when(text != "", text)).alias("lines"),
    )


def _merge_segment_reports(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive `_build_segment_reports` rows with the same conv_id into one report."""
    segment_reports = (row for batch in batches for row in batch.to_pylist())
    for conv_id, rows in groupby(segment_reports, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(_COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for row in rows:
            totals = {name: total + row[name] for name, total in totals.items()}
            audits.append(row["audit"])
            if row["lines"]:
                digest.update((separator + row["lines"]).encode())
                separator = "\n"
        report = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([report], schema)
