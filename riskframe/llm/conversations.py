"""Detect faults in conversations and repair their structure with minimum-cost edits.

Spark sorts the turns and flags their faults, so the ``role_grammar`` parser sees only two characters per turn.
A typical conversation is shuffled once. A longer one is sorted across tasks and split into parts. The parts are
parsed in parallel, their repair paths are combined by tree reduction, and the optimal path is propagated back
down. No task therefore holds more than one part, and the edits match those of a single parse.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    lit,
    make_valid_utf8,
    row_number,
    rpad,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.sqltext import ident
from riskframe.llm.frames import (
    WORD,
    join_group_attributes,
    map_texts,
    null_to_empty,
    select_aliased,
)
from riskframe.llm.role_grammar import (
    BLANK,
    CHAT,
    DELETE,
    DUPLICATE,
    END,
    INSERT,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    RepairPath,
    RepairParser,
    RoleGrammar,
    compose_paths,
)
from riskframe.operators.ordering import with_row_number
from riskframe.sources.storage import checkpoint

SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
# Most conversations share a few role and fault patterns, so each task caches this many repairs.
REPAIR_CACHE_SIZE = 4096

_REPAIR_PATHS_TYPE = "array<struct<entry: bigint, exit: bigint, cost: bigint, rank: bigint, via: array<bigint>>>"
_REPAIR_TYPE = "struct<cost: bigint, audit: string, survivors: array<struct<source: int, role: string>>>"


def repair_conversations(
    turns_df: DataFrame,
    grammar: RoleGrammar = CHAT,
    costs: EditCosts = EditCosts(),
    part_turns: int = 256,
    fan_in: int = 256,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repair each conversation to match ``grammar`` at minimum cost, breaking ties by the smallest audit string.

    Each turn gets the first fault that applies: ``blank``, ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (no sentence-ending punctuation). Blank and duplicate turns are always deleted. Roles are
    identified by their first character.

    Returns one row per conversation, or one per part if it exceeds ``part_turns`` turns: the id, ``part`` (increasing;
    null if unsplit), the repaired ``messages`` (role and text, with empty text for inserted turns), the three fault
    counts, ``gaps`` (skipped turn numbers; null on bigint overflow), ``illegal`` (adjacent role pairs that the
    grammar forbids), ``cost`` and ``audit``. ``part_turns`` and ``fan_in`` do not affect the cost or the audit.

    Turns are sorted by number, nulls first, then by role and text. A null role or text is treated as empty, and long
    texts are read in full. Repeated rows count as duplicates. Rows with a null id form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    if part_turns < 1 or fan_in < 2:
        raise ValueError("part_turns must be positive, and fan_in at least 2")
    parser = RepairParser(grammar, costs)
    df = select_aliased(
        turns_df, id=id_column, turn=turn_column, role=role_column, text=text_column
    )
    # Wrap the id in a struct to make the join key null-safe.
    df = df.select(
        struct("id").alias("key"),
        "turn",
        *[_to_valid_utf8(name).alias(name) for name in ("role", "text")],
    )

    long_df = checkpoint(
        df.groupBy("key")
        .agg(count("*").alias("n_rows"))
        .where(col("n_rows") > part_turns)
    )
    if n_long_turns := long_df.agg(F.sum("n_rows")).first()[0]:
        df = join_group_attributes(
            df, long_df.withColumn("is_long", lit(True)), "key", spread_by="turn"
        )
        parts_df = _aggregate_parts(
            _number_turns_distributed(df.where("is_long"), part_turns), parser
        )
        parts_df = parts_df.join(
            _resolve_boundary_states(
                parts_df, parser, n_long_turns // part_turns, fan_in
            ),
            ["key", "part"],
        )
        repaired_df = _repair_parts(
            _build_single_parts(df.where("is_long IS NULL"), parser), parser
        ).union(_repair_parts(parts_df, parser))
    else:
        repaired_df = _repair_parts(_build_single_parts(df, parser), parser)
    return repaired_df.withColumnRenamed("id", id_column)


def _to_valid_utf8(column: str) -> Column:
    return make_valid_utf8(null_to_empty(column))


def _build_single_parts(df: DataFrame, parser: RepairParser) -> DataFrame:
    """Aggregate each short conversation into a single part with entry state ``START`` and exit state ``END``."""
    window = Window.partitionBy("key").orderBy("turn", "role", "text")
    df = df.withColumns(
        {"position": row_number().over(window), "previous": lag(_place()).over(window)}
    )
    is_first = (
        row_number().over(Window.partitionBy("key", "role", "text").orderBy("position"))
        == 1
    )
    df = df.withColumns({"is_first": is_first, "part": lit(None).cast("bigint")})
    return _aggregate_parts(df, parser).selectExpr(
        "*", f"{START}L AS entry", f"{END}L AS exit"
    )


def _number_turns_distributed(df: DataFrame, part_turns: int) -> DataFrame:
    """Add the same window columns as ``_build_single_parts``, for conversations too large to sort in one task."""
    df = with_row_number(df, ["key", "turn", "role", "text"], "position")
    part = expr(f"position DIV {part_turns} AS part")
    first_seen_df = df.groupBy("key", "role", sha2("text", 256)).agg(
        F.min("position").alias("position")
    )
    first_seen_df = first_seen_df.groupBy("key", part).agg(
        collect_list("position").alias("firsts")
    )
    boundary_df = df.where(f"(position + 1) % {part_turns} = 0").withColumn(
        "position", col("position") + 1
    )

    df = df.select("*", part).join(first_seen_df, ["key", "part"], "left")
    df = df.join(
        boundary_df.select("key", part, _place().alias("handed_on")),
        ["key", "part"],
        "left",
    )
    previous_turn = lag(_place()).over(
        Window.partitionBy("key", "part").orderBy("position")
    )
    is_first = expr("array_contains(firsts, position) <=> true")
    return df.withColumns(
        {"previous": coalesce(previous_turn, "handed_on"), "is_first": is_first}
    )


def _role_initial() -> Column:
    return rpad("role", 1, " ").alias("initial")


def _place() -> Column:
    return struct("turn", _role_initial())


def _aggregate_parts(df: DataFrame, parser: RepairParser) -> DataFrame:
    """Aggregate to one row per part with ``turns``, ``initials``, ``faults``, and ``gaps`` and ``illegal`` counts."""
    text = col("text")
    fault = when(~text.rlike(WORD), BLANK).when(~col("is_first"), DUPLICATE)
    fault = (
        fault.when(text.rlike(SENTENCE_END_PATTERN), SOUND)
        .otherwise(TRUNCATED)
        .alias("fault")
    )
    parts_df = df.groupBy("key", "part").agg(
        sort_array(collect_list(struct("position", "role", "text"))).alias("turns"),
        sort_array(collect_list(struct("position", _role_initial(), fault))).alias(
            "marks"
        ),
        expr(
            "try_cast(sum(greatest(CAST(turn AS DECIMAL(20)) - previous.turn - 1, 0)) AS BIGINT) AS gaps"
        ),
        count_if(
            ~concat("previous.initial", _role_initial()).isin(parser.legal_pairs())
        ).alias("illegal"),
    )
    code_columns = {
        "initials": array_join("marks.initial", ""),
        "faults": array_join("marks.fault", ""),
    }
    return parts_df.withColumns(code_columns).drop("marks")


def _resolve_boundary_states(
    parts_df: DataFrame, parser: RepairParser, last_part: int, fan_in: int
) -> DataFrame:
    """Return each part's top-level ``entry`` and ``exit`` parser states on its conversation's optimal repair path."""
    paths_type = _arrow_type(_REPAIR_PATHS_TYPE)

    def to_arrow_array(path_lists: Iterator[list[RepairPath]]) -> pa.Array:
        return pa.array(
            [[path._asdict() for path in paths] for paths in path_lists], paths_type
        )

    @arrow_udf(_REPAIR_PATHS_TYPE)
    def parse_udf(initials: pa.Array, faults: pa.Array) -> pa.Array:
        return to_arrow_array(
            map(parser.passages, initials.to_pylist(), faults.to_pylist())
        )

    @arrow_udf(_REPAIR_PATHS_TYPE)
    def compose_udf(groups: pa.Array) -> pa.Array:
        return to_arrow_array(
            compose_paths(
                [[RepairPath(**path) for path in part] for part in group.as_py()]
            )
            for group in groups
        )

    level_df = checkpoint(
        parts_df.select(
            "key", "part", parse_udf("initials", "faults").alias("passages")
        )
    )
    levels = []
    while last_part:
        members = sort_array(collect_list(struct("part", "passages"))).alias("members")
        groups_df = level_df.groupBy("key", expr(f"part DIV {fan_in} AS part")).agg(
            members
        )
        paths, children = compose_udf("members.passages").alias("passages"), col(
            "members.part"
        ).alias("children")
        levels.append(
            level_df := checkpoint(groups_df.select("key", "part", children, paths))
        )
        last_part //= fan_in

    states_df = level_df.selectExpr(
        "key", "part", f"{START}L AS entry", f"{END}L AS exit"
    )
    for level_df in reversed(levels):
        via_expr = "filter(passages, way -> way.entry = entry AND way.exit = exit)[0].via AS via"
        best_paths_df = level_df.join(states_df, ["key", "part"]).selectExpr(
            "key", via_expr, "posexplode(children) AS (place, part)"
        )
        states_df = best_paths_df.selectExpr(
            "key", "part", "via[place] AS entry", "via[place + 1] AS exit"
        )
    return checkpoint(states_df)


def _repair_parts(parts_df: DataFrame, parser: RepairParser) -> DataFrame:
    """Parse each part from its entry state to its exit state, and apply the edits to its turns."""
    repair_type = _arrow_type(_REPAIR_TYPE)

    def plan_repair(*repair_args: str | int) -> dict:
        repair = parser.repair(*repair_args)
        output_turns = []
        source_idx = 0
        for edit, role in zip(repair.audit, repair.roles):
            if edit != DELETE:
                output_turns.append(
                    {
                        "source": None if edit == INSERT else source_idx,
                        "role": role or None,
                    }
                )
            source_idx += edit != INSERT
        return {"cost": repair.cost, "audit": repair.audit, "survivors": output_turns}

    @arrow_udf(_REPAIR_TYPE)
    def repair_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_plan = lru_cache(REPAIR_CACHE_SIZE)(plan_repair)
        for batch in batches:
            yield pa.array(
                list(
                    map(cached_plan, *(field.to_pylist() for field in batch.flatten()))
                ),
                repair_type,
            )

    message_expr = "struct(coalesce(kept.role, turns[kept.source].role) AS role, nvl(turns[kept.source].text, '') AS text)"
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return parts_df.withColumn(
        "repair", repair_udf(struct("initials", "faults", "entry", "exit"))
    ).selectExpr(
        "key.id",
        "part",
        f"transform(repair.survivors, kept -> {message_expr}) AS messages",
        "gaps",
        *(
            f"bigint(regexp_count(faults, '{code}')) AS {name}"
            for name, code in fault_codes.items()
        ),
        "illegal",
        "repair.cost",
        "repair.audit",
    )


def _arrow_type(sql_type: str) -> pa.DataType:
    return to_arrow_schema(StructType.fromDDL(f"value {sql_type}"))[0].type


def repaired_turns(repaired_df: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Explode the output of ``repair_conversations`` into one row per turn: the id, ``turn``, ``role`` and ``text``.

    Turns are numbered consecutively from 0. Long conversations are numbered across tasks, and the others need no
    shuffle. A conversation whose turns were all deleted produces no rows. A null id is treated as a regular id.
    """
    df = select_aliased(repaired_df, id=id_column, part="part", messages="messages")
    df = df.selectExpr(
        "struct(id) AS key", "part", "posexplode(messages) AS (place, message)"
    )
    short_df = df.where("part IS NULL").withColumn("turn", col("place").cast("bigint"))

    long_df = with_row_number(
        checkpoint(df.where("part IS NOT NULL")), ["key", "part", "place"], "position"
    )
    starts_df = checkpoint(
        long_df.groupBy("key").agg(
            F.min("position").alias("start"), count("*").alias("n_rows")
        )
    )
    long_df = join_group_attributes(
        long_df, starts_df, "key", spread_by="position"
    ).withColumn("turn", expr("position - start"))
    columns = f"key.id AS {ident(id_column)}", "turn", "message.*"
    return short_df.selectExpr(*columns).union(long_df.selectExpr(*columns))


def repair_report(
    repaired_df: DataFrame,
    expected_df: DataFrame | None = None,
    id_column: str = "conv_id",
) -> DataFrame:
    """Summarise the output of ``repair_conversations`` as one row per conversation: the id, ``COUNT_COLUMNS``,
    ``audit``, and ``repaired_sha256``, the hash of its messages as newline-separated ``role:text`` lines.

    Ids in ``expected_df`` with no turns get zero counts, an empty audit and the hash of the empty string. SHA-256 is
    sequential, so the parts of a long conversation are streamed through a single task one at a time.
    """
    lines_expr = "array_join(transform(messages, message -> concat(message.role, ':', message.text)), char(10))"
    df = repaired_df.selectExpr(
        f"{ident(id_column)} AS id",
        "part",
        *COUNT_COLUMNS,
        "audit",
        f"binary(nullif({lines_expr}, '')) AS text",
    )
    digest = sha2(coalesce("text", lit(b"")), 256).alias("repaired_sha256")
    report_df = df.where("part IS NULL").select("id", *COUNT_COLUMNS, "audit", digest)
    schema = report_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        for conv_id, conv_parts in groupby(parts, itemgetter("id")):
            yield pa.RecordBatch.from_pylist(
                [{"id": conv_id} | _merge_part_reports(conv_parts)], arrow_schema
            )

    sorted_parts_df = (
        df.where("part IS NOT NULL")
        .repartition("id")
        .sortWithinPartitions("id", "part")
    )
    report_df = report_df.union(map_texts(sorted_parts_df, merge_parts, schema))
    if expected_df is not None:
        defaults = [
            *(f"0L AS {name}" for name in COUNT_COLUMNS),
            "'' AS audit",
            "sha2('', 256) AS repaired_sha256",
        ]
        report_df = report_df.union(
            select_aliased(expected_df, id=id_column)
            .distinct()
            .selectExpr("id", *defaults)
        )
        # Every turn adds a character to the audit, so max() prefers a real row over the default one.
        deduped_df = report_df.groupBy("id").agg(
            F.max(struct("audit", *COUNT_COLUMNS, "repaired_sha256")).alias("row")
        )
        report_df = deduped_df.select("id", "row.*").select(*report_df.columns)
    return report_df.withColumnRenamed("id", id_column)


def _merge_part_reports(parts: Iterator[dict]) -> dict:
    totals = dict.fromkeys(COUNT_COLUMNS, 0)
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for part in parts:
        for name, total in totals.items():
            fits_int64 = None not in (total, part[name]) and total + part[name] < 2**63
            totals[name] = total + part[name] if fits_int64 else None
        audits.append(part["audit"])
        if part["text"]:
            digest.update(separator + part["text"])
            separator = b"\n"
    return totals | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
