"""Link tool calls with their results, put them in order, validate arguments and write canonical JSON.

Calls and results meet in a hash join on conversation and call id. A call may name earlier calls whose results it
needs (``after``, one row for each); its ``step`` is the longest chain of calls that must come before it. Sorting a
conversation by ``step``, ``position`` and ``call_id`` is thus a topological order. Steps are found by pointer
doubling: in every round a call that waits for another takes over what that one waits for, if that is a single
call. A chain of n calls takes about log2 n rounds. No task holds a whole conversation.

Defined cases: calls that share an id all get the first result of that id, and wait for all that any of them names;
a further result of an id, and a result without a call, have rows of their own; an ``after`` that names no call
counts as none; calls that wait for each other in a circle, or for one that does, have a null step. Equal numbers
are written alike, whether as ``100``, ``100.0`` or ``1e2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import shared_folder

_KEY = ["conversation", "call_id"]
# What Spark calls the JSON values that each type name allows.
_TYPES = {
    "string": "^STRING",
    "integer": "^BIGINT",
    "number": "^(BIGINT|DOUBLE|DECIMAL)",
    "boolean": "^BOOLEAN",
    "array": "^ARRAY",
    "object": "^OBJECT",
}


def steps(calls: DataFrame) -> DataFrame:
    """(conversation, call_id, step) for every distinct call id."""
    shared_folder(calls.sparkSession)  # sets the checkpoint folder where a local session has none
    ids = calls.select(*_KEY).distinct()
    known = ids.select("conversation", F.col("call_id").alias("before"))
    waits = calls.select(*_KEY, F.col("after").alias("before")).distinct().join(known, ["conversation", "before"], "left_semi")
    # Rows without ``before`` say how many calls come first at least; the others, that a call is ``far`` behind another.
    none = F.lit(None).cast("string")
    start, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = ids.select(*_KEY, none.alias("before"), start.alias("far")).unionByName(waits.select(*_KEY, "before", one.alias("far"))).checkpoint()
    # No chain is longer than this, so only calls in a circle get there.
    longest = ids.count()
    progress = F.count("before"), F.coalesce(F.sum(F.when(F.col("before").isNotNull(), F.col("far"))), F.lit(0))
    last, now = None, tuple(rows.agg(*progress).first())
    while now[0] and now != last:
        called = rows.groupBy("conversation", F.col("call_id").alias("before")).agg(
            F.max(F.when(F.col("before").isNull(), F.col("far"))).alias("least"),
            F.count("before").alias("open"),
            F.max(F.when(F.col("before").isNotNull(), F.struct("before", "far"))).alias("next"),
        )
        seen = F.struct(none.alias("before"), (F.col("far") + F.col("least")).alias("far"))
        same = F.struct("before", "far")
        further = F.struct(F.col("next.before").alias("before"), (F.col("far") + F.col("next.far")).alias("far"))
        found = F.when(F.col("open") == 0, F.array(seen)).when(F.col("open") == 1, F.array(seen, further)).otherwise(F.array(same))
        moved = rows.where("before is not null").join(called, ["conversation", "before"]).select(*_KEY, F.explode(found).alias("found"))
        moved = moved.select(*_KEY, "found.before", F.least("found.far", F.lit(longest)).alias("far"))
        rows = rows.where("before is null").unionByName(moved).groupBy(*_KEY, "before").agg(F.max("far").alias("far")).checkpoint()
        last, now = now, tuple(rows.agg(*progress).first())
    return rows.groupBy(*_KEY).agg(F.when(F.count("before") == 0, F.max("far")).alias("step"))


def _plain_number(part: Column) -> Column:
    """A piece of JSON with at most one number, written without an exponent or trailing zeros."""
    number = r"(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d{1,3}))?(?![\d.eE])"
    sign, whole, fraction, power = (F.regexp_extract(part, number, i) for i in range(1, 5))
    digits, point = F.concat(whole, fraction), F.length(whole) + F.coalesce(power.try_cast("int"), F.lit(0))
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits, F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    point = F.greatest(point, F.lit(1))
    before, behind = F.substring(padded, F.lit(1), point), F.rtrim(F.substring(padded, point + 1, F.length(padded)), F.lit("0"))
    before = F.regexp_replace(before, "^0+(?=\\d)", "")
    plain = F.concat(sign, before, F.when(behind != "", F.concat(F.lit("."), behind)).otherwise(""))
    return F.when(F.rlike(part, F.lit(r"\d[.eE]")) & (whole != ""), F.regexp_replace(part, F.lit(number), plain)).otherwise(part)


def plain_numbers(json: Column) -> Column:
    """JSON text in which equal numbers are written alike; what stands in strings is left as it is.

    Numbers with exponents of four digits or more are left too: they are beyond what JSON readers can hold.
    """
    # Valid JSON has no control characters in strings, so two of them can stand for escaped backslashes and quotes.
    hidden = F.replace(F.replace(json, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    outside = lambda piece: F.array_join(F.transform(F.split(piece, ","), _plain_number), ",")
    pieces = F.transform(F.split(hidden, '"'), lambda piece, i: F.when(i % 2 == 0, outside(piece)).otherwise(piece))
    return F.replace(F.replace(F.array_join(pieces, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a JSON text of arguments, given (name, type, required) of each parameter; sorted."""
    values = F.try_variant_get(F.try_parse_json(arguments), "$", "map<string,variant>")
    names = F.map_keys(values)
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.array_contains(names, p["name"])), lambda p: F.concat(F.lit("missing "), p["name"]))
    unknown = F.transform(F.array_except(names, F.transform(parameters, lambda p: p["name"])), lambda n: F.concat(F.lit("unknown "), n))
    patterns = F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])
    wrong = F.filter(parameters, lambda p: ~F.rlike(F.schema_of_variant(F.element_at(values, p["name"])), patterns[p["type"]]))
    wrong = F.transform(wrong, lambda p: F.concat(F.lit("not "), p["type"], F.lit(" "), p["name"]))
    found = F.array_sort(F.concat(missing, unknown, wrong))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(values.isNull(), F.array(F.lit("not an object"))).otherwise(found)


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call, and per result that no call takes.

    ``calls`` has conversation, call_id, position, tool, arguments (JSON) and after; a call that waits for several
    others has a row for each, alike but for ``after``. ``results`` has conversation,
    call_id, position and content; ``parameters`` tool, name, type and required. ``message`` is the call with its
    result as canonical JSON: keys sorted at every level, no white space. Arguments that are no JSON stand in it
    as text.
    """
    nth = F.row_number().over(Window.partitionBy(*_KEY).orderBy("position", "content"))
    answers = results.select(*_KEY, F.struct("position", "content").alias("result"), nth.alias("nth"))
    tools = parameters.groupBy("tool").agg(F.array_sort(F.collect_list(F.struct("name", "type", "required"))).alias("parameters"))
    plain = F.when(F.try_parse_json("arguments").isNotNull(), plain_numbers(F.col("arguments"))).otherwise(F.col("arguments"))
    known = calls.select(*_KEY, "position", "tool", plain.alias("arguments"), F.lit(True).alias("called"), F.lit(1).alias("nth")).distinct()
    checked = known.join(tools, "tool", "left").withColumn("faults", argument_faults(F.col("arguments"), F.col("parameters")))
    linked = checked.join(steps(calls), _KEY, "left").join(answers.hint("shuffle_hash"), [*_KEY, "nth"], "full")
    parsed = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct(F.col("arguments").alias("text"))))
    message = F.struct(
        F.when(F.col("called"), parsed).alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("result.content").alias("result")
    )
    link = F.when(F.col("called") & F.col("result").isNotNull(), "linked").when(F.col("called"), "no result")
    return linked.select(
        *_KEY,
        "step",
        "position",
        "tool",
        F.col("result.position").alias("result_position"),
        link.when(F.col("nth") > 1, "further result").otherwise("no call").alias("link"),
        "faults",
        F.to_json(message, {"ignoreNullFields": "false"}).alias("message"),
    )
