"""Repair chat transcripts so that user and assistant turns alternate after an optional system prompt.

A conversation's rows are ordered by ``turn`` (nulls first), then by role and text. Each row is assigned at most one
defect, in order of precedence: ``blank`` (whitespace only), ``duplicate`` (same role and text as an earlier row) or
``truncated`` (does not end in ".", "!" or "?"). Blank and duplicate rows are deleted, and ``role_edits`` finds the
remaining minimum-cost edits. Roles are identified by their first character.

A normal-sized conversation is a single segment and needs one shuffle. An oversized one is split into segments, which
separate tasks reduce to one step each. The same path search then runs over those steps, hierarchically if there are
many, and assigns each segment the entry and exit states for its own search. The result does not depend on the
segment boundaries.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from starsift.llm.documents import ASCII_WHITESPACE
from starsift.llm.role_edits import (
    END,
    FORCED_DELETE,
    START,
    EditCosts,
    Transition,
    Step,
    as_one_step,
    find_min_cost_path,
    build_steps_by_code,
)
from starsift.plans.joins import join_lookup
from starsift.plans.ranking import with_exclusive_cumsum
from starsift.plans.reuse import materialize, materialize_steps, with_pushdown_barrier
from starsift.plans.tasks import register_pickle_by_value
from starsift.validation import require_columns

register_pickle_by_value(__name__)

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

# Estimated per-row overhead on top of the text size. This also caps the number of rows per segment.
ROW_OVERHEAD_BYTES = 1024

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_SINGLE_SEGMENT_ROUTE = f"struct({START}L AS entry, {START}L AS end, 0L AS first_turn)"
_ROUTES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["entry", "end", "first_turn"], pa.int64()))
)
_STEP_TYPE = pa.list_(pa.list_(pa.list_(pa.int64())))
_EDIT_SCRIPT_TYPE = pa.list_(
    pa.struct(
        {
            "row": pa.int32(),
            "edit": pa.string(),
            "new_role": pa.string(),
            "cost": pa.int64(),
        }
    )
)
_SUMMARY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["conv_id", *COUNT_COLUMNS], pa.int64()),
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }
)
_SUMMARY_BATCH_SIZE = 4096


def plan_repairs(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_bytes: int = 4 << 20,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute each conversation's minimum-cost repair, as one row of ``edits`` per ``conv_id`` and ``segment``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Null roles and texts
    are treated as empty, rows with a null ``conv_id`` are dropped, and repeated rows count as duplicates. Cost ties
    are broken by the lexicographically smallest ``audit``. Empty input produces an empty plan.

    For any conversation, a task holds at most ``segment_bytes`` plus one row, or ``fan_in`` steps. Pass the plan to
    ``repaired_turns``, ``list_edits``, ``count_faults`` or ``audit_repairs``; materialize it first to use several.
    """
    require_columns(turns, ("conv_id", "turn", "role", "text"), "the conversations")
    if segment_bytes < 1 or fan_in < 2:
        raise ValueError("segment_bytes must be positive, and fan_in at least 2")
    steps_by_code = build_steps_by_code(costs)
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    rows = turns.selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", *string_exprs
    ).where("conv_id IS NOT NULL")
    sizes = rows.groupBy("conv_id").agg(F.sum(_estimate_row_bytes()).alias("bytes"))
    oversized_ids = materialize(
        sizes.where(F.col("bytes") > segment_bytes).select("conv_id")
    )
    if oversized_ids.isEmpty():
        return _with_edits(_group_unsplit_conversations(rows), steps_by_code)
    normal_rows, oversized_rows = (
        join_lookup(rows, oversized_ids, ["conv_id"], how, salt_by=["turn", "text"])
        for how in ("left_anti", "left_semi")
    )
    segments = materialize_steps(
        turns.sparkSession, lambda: _split_into_segments(oversized_rows, segment_bytes)
    )
    return _with_edits(
        _group_unsplit_conversations(normal_rows).unionByName(
            _with_boundary_states(segments, steps_by_code, fan_in)
        ),
        steps_by_code,
    )


def repaired_turns(plan: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``.

    Inserted turns have empty text, for an annotator or model to fill in. A conversation may end up with no turns.
    """
    exploded = plan.select("conv_id", "first_turn", F.posexplode(_repaired_turns()))
    return exploded.selectExpr(
        "conv_id", "first_turn + pos AS turn", "col.role", "col.text"
    )


def list_edits(plan: DataFrame) -> DataFrame:
    """Return one row per edit, sequenced by ``segment`` and ``step``, with its source row unless it is an insertion.

    ``gaps`` counts the turn numbers missing before the next row, and ``illegal`` flags an invalid role transition
    to that row.
    """
    exploded = plan.select(
        "conv_id", "segment", F.posexplode("edits").alias("step", "edit")
    )
    return exploded.select("conv_id", "segment", "step", "edit.*")


def count_faults(plan: DataFrame) -> DataFrame:
    """Sum the missing turn numbers, defective rows, invalid role transitions and repair cost per conversation."""
    return plan.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def audit_repairs(plan: DataFrame) -> DataFrame:
    """Return the ``count_faults`` columns plus the full ``audit`` string and ``repaired_sha256``.

    The hash covers the repaired ``role:text`` lines and must be computed sequentially, so the segments of an
    oversized conversation are streamed through a single task, one at a time. All other conversations are hashed
    before the repartition, so their texts are not shuffled again.
    """
    lines = F.transform(
        _repaired_turns(),
        lambda turn: F.concat(F.lit("\n"), turn["role"], F.lit(":"), turn["text"]),
    )
    text = F.substr(
        F.array_join(lines, ""), F.when(F.col("first_turn") == 0, 2).otherwise(1)
    )
    segments = plan.select(
        "conv_id",
        "segment",
        *COUNT_COLUMNS,
        "audit",
        F.when(F.col("is_whole"), F.sha2(text, 256)).alias("sha256"),
        F.when(F.col("is_whole"), "").otherwise(text).cast("binary").alias("text"),
    )
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(
        _summarize_segments, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def _estimate_row_bytes() -> Column:
    return (
        F.octet_length("text").cast("bigint")
        + F.octet_length("role")
        + ROW_OVERHEAD_BYTES
    )


def _collect_ordered_rows() -> Column:
    """Build an aggregate that collects a group's sorted rows and their defects. Requires an ``is_repeat`` column."""
    last_character = F.right(F.rtrim("text", F.lit(ASCII_WHITESPACE)), F.lit(1))
    blank, duplicate, truncated = DEFECT_TYPES
    defect = (
        F.when(last_character == "", blank)
        .when(F.col("is_repeat"), duplicate)
        .when(~last_character.isin(".", "!", "?"), truncated)
    )
    row = F.struct("turn", "role", "text", "is_repeat", defect.alias("fault"))
    return F.sort_array(F.collect_list(row)).alias("rows")


def _group_unsplit_conversations(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged_rows = rows.repartition("conv_id").withColumn("is_repeat", is_duplicate)
    return flagged_rows.groupBy("conv_id").agg(
        _collect_ordered_rows(),
        F.expr("0L AS segment"),
        F.expr("cast(NULL AS struct<turn: bigint, role: string>) AS following"),
        F.expr(f"{_SINGLE_SEGMENT_ROUTE} AS route"),
        F.expr("true AS is_whole"),
    )


def _split_into_segments(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Group ``rows`` by ``segment``, with each segment's ``start`` and ``end`` as cumulative estimated byte offsets."""
    # The id lets a sort spread identical rows across tasks. Materialize it, as a task retry could assign other ids.
    rows_with_id = materialize(
        rows.withColumns(
            {"id": F.monotonically_increasing_id(), "weight": _estimate_row_bytes()}
        )
    )
    first_occurrences = rows_with_id.groupBy(
        "conv_id", "role", F.sha2("text", 256)
    ).agg(F.expr("min_by(id, (turn, id)) AS id"))
    flagged_rows = rows_with_id.join(
        first_occurrences.selectExpr("id", "false AS is_repeat"), "id", "left"
    ).fillna(True, "is_repeat")
    rows_with_offset = with_exclusive_cumsum(
        flagged_rows, ["conv_id", "turn", "role", "text", "id"], "weight", "start"
    )
    return rows_with_offset.groupBy(
        "conv_id", F.expr(f"start div {segment_bytes} AS segment")
    ).agg(
        _collect_ordered_rows(),
        F.expr("min(start) AS start"),
        F.expr("max(start + weight) AS end"),
    )


def _with_boundary_states(
    segments: DataFrame, steps_by_code: dict[str, Step], fan_in: int
) -> DataFrame:
    """Add each segment's ``route`` and the next segment's first row as ``following``. Neither requires the texts."""

    @F.arrow_udf(from_arrow_type(_STEP_TYPE))
    def reduce_to_step(role_sequences: pa.Array) -> pa.Array:
        return _serialize_blocks(
            [
                [steps_by_code[code] for code in sequence]
                for sequence in role_sequences.to_pylist()
            ]
        )

    first_row_sql = "struct(rows.turn[0] AS turn, rows.role[0] AS role) AS following"
    first_rows = segments.selectExpr("conv_id", "start AS end", first_row_sql)
    encoded_segments = segments.select(
        "conv_id", "segment", "end", _encode_roles().alias("shape")
    )
    with_next_row = encoded_segments.join(first_rows, ["conv_id", "end"], "left")
    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to compute.
    repartitioned = with_next_row.repartition(
        4 * segments.sparkSession.sparkContext.defaultParallelism, "conv_id", "segment"
    )
    segment_steps = materialize(
        repartitioned.select(
            "conv_id",
            "segment",
            "following",
            reduce_to_step(_append_end_marker("shape")).alias("step"),
        )
    )
    boundary_states = segment_steps.drop("step").join(
        _compute_routes(segment_steps, fan_in), ["conv_id", "segment"]
    )
    joined = join_lookup(
        segments.drop("start", "end"),
        boundary_states,
        ["conv_id", "segment"],
        "inner",
        salt_by=["segment"],
    )
    return joined.withColumn("is_whole", F.lit(False))


def _compute_routes(segment_steps: DataFrame, fan_in: int) -> DataFrame:
    """Compute each ``segment``'s entry state, exit state and turn offset on the optimal path, given its ``step``."""

    @F.arrow_udf(from_arrow_type(_STEP_TYPE))
    def reduce_to_step(blocks: pa.Array) -> pa.Array:
        return _serialize_blocks([_deserialize_block(block) for block in blocks])

    @F.arrow_udf(from_arrow_type(_ROUTES_TYPE))
    def split_routes(blocks: pa.Array, routes: pa.Array) -> pa.Array:
        pairs = zip(map(_deserialize_block, blocks), routes.to_pylist(), strict=True)
        return pa.array(
            [list(_compute_inner_routes(steps, **route)) for steps, route in pairs],
            _ROUTES_TYPE,
        )

    grouped = segment_steps.groupBy(
        "conv_id", F.expr(f"segment div {fan_in} AS segment")
    )
    blocks = materialize(
        grouped.agg(F.expr("sort_array(collect_list(struct(segment, step))) AS parts"))
    )
    if blocks.groupBy("conv_id").count().where("count > 1").isEmpty():
        block_routes = blocks.withColumn("route", F.expr(_SINGLE_SEGMENT_ROUTE))
    else:
        block_routes = blocks.join(
            _compute_routes(
                blocks.withColumn("step", reduce_to_step("parts.step")), fan_in
            ),
            ["conv_id", "segment"],
        )
    route_arrays = block_routes.select(
        "conv_id", "parts.segment", split_routes("parts.step", "route").alias("route")
    )
    return route_arrays.select("conv_id", F.inline(F.arrays_zip("segment", "route")))


def _compute_inner_routes(
    steps: list[Step], entry: int, end: int, first_turn: int
) -> Iterator[tuple[int, int, int]]:
    for transition in find_min_cost_path(steps, entry, end):
        yield entry, transition.target, first_turn
        entry = transition.target
        first_turn = first_turn + transition.turns


def _serialize_blocks(blocks: list[list[Step]]) -> pa.Array:
    """Reduce each block to a single step and serialize the results as an Arrow array."""
    reduced_steps = map(as_one_step, blocks)
    return pa.array(
        [
            [[transition[:3] for transition in transitions] for transitions in step]
            for step in reduced_steps
        ],
        _STEP_TYPE,
    )


def _deserialize_block(block: pa.ListScalar) -> list[Step]:
    return [
        [[Transition(*fields) for fields in transitions] for transitions in step]
        for step in block.as_py()
    ]


def _encode_roles() -> Column:
    """Encode ``rows`` as a string with one ``role_edits`` code character per row."""

    def encode_row(row: Column) -> Column:
        initial = F.left(row["role"], F.lit(1))
        defect = row["fault"]
        role_code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
        return (
            F.when(F.isnull(defect), role_code)
            .when(defect == "truncated", F.upper(role_code))
            .otherwise(FORCED_DELETE)
        )

    return F.array_join(F.transform("rows", encode_row), "")


def _append_end_marker(role_sequence: Column | str) -> Column:
    return F.concat(role_sequence, F.when(F.isnull("following"), END).otherwise(""))


def _with_edits(segments: DataFrame, steps_by_code: dict[str, Step]) -> DataFrame:
    """Compute each segment's edits, defect counts and audit string.

    Only the boundary states and role codes are sent to Python, where each distinct input is solved once per batch.
    """

    def build_edit_script(segment_key: str) -> list[tuple]:
        path = find_min_cost_path(
            [steps_by_code[code] for code in segment_key[2:]],
            int(segment_key[0]),
            int(segment_key[1]),
        )
        return [
            (None if edit.edit == "I" else row_idx, *edit)
            for row_idx, transition in enumerate(path)
            for edit in transition.edits
        ]

    @F.arrow_udf(from_arrow_type(_EDIT_SCRIPT_TYPE))
    def compute_edit_scripts(segment_keys: pa.Array) -> pa.Array:
        encoded_keys = segment_keys.dictionary_encode()
        return pa.array(
            map(build_edit_script, encoded_keys.dictionary.to_pylist()),
            _EDIT_SCRIPT_TYPE,
        ).take(encoded_keys.indices)

    def enrich_edit(edit: Column) -> Column:
        row = F.get("rows", edit["row"])
        next_in_segment = F.get("rows", edit["row"] + 1)
        next_row = F.coalesce(
            next_in_segment.dropFields("text", "is_repeat", "fault"), "following"
        )
        role_pair = F.concat(
            F.left(row["role"], F.lit(1)), F.left(next_row["role"], F.lit(1))
        )
        return F.struct(
            *(edit[name].alias(name) for name in ("edit", "new_role", "cost")),
            *(row[name].alias(name) for name in ("turn", "role", "text", "fault")),
            F.greatest(next_row["turn"] - row["turn"] - 1, F.lit(0)).alias("gaps"),
            F.coalesce(~role_pair.isin(*_VALID_ROLE_PAIRS), F.lit(False)).alias(
                "illegal"
            ),
        )

    def sum_over_edits(value_sql: str) -> str:
        return f"aggregate(edits, 0L, (total, edit) -> total + bigint({value_sql}))"

    with_scripts = segments.withColumn(
        "script",
        compute_edit_scripts(
            F.concat("route.entry", "route.end", _append_end_marker(_encode_roles()))
        ),
    )
    return with_pushdown_barrier(
        with_scripts, "edits", F.transform("script", enrich_edit)
    ).selectExpr(
        "conv_id",
        "segment",
        "is_whole",
        "route.first_turn",
        *(
            sum_over_edits(
                f"edit.fault <=> '{name}'" if name in DEFECT_TYPES else f"edit.{name}"
            )
            + f" AS {name}"
            for name in COUNT_COLUMNS
        ),
        "array_join(edits.edit, '') AS audit",
        "edits",
    )


def _repaired_turns() -> Column:
    def apply_edit(edit: Column) -> Column:
        role = F.coalesce(edit["new_role"], edit["role"])
        text = F.coalesce(edit["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.filter("edits", lambda edit: edit["edit"] != "D"), apply_edit)


def _summarize_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = []
    for conv_id, segments in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        counts, audit_parts, digest = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
        )
        for segment in segments:
            counts = {name: count + segment[name] for name, count in counts.items()}
            audit_parts.append(segment["audit"])
            digest.update(segment["text"])
        sha256 = segment["sha256"] or digest.hexdigest()
        summaries.append(
            {
                "conv_id": conv_id,
                **counts,
                "audit": "".join(audit_parts),
                "repaired_sha256": sha256,
            }
        )
        if len(summaries) == _SUMMARY_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)
            summaries = []
    yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)
