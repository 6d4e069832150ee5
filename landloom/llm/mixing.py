"""Mix sources to target weights by pivotal dependent rounding, in built-in functions only.

A source's target asks for a fractional number of copies of each of its documents. Two fractional
documents trade words at random until one of them is whole (Deville and Tillé, 1998; Srinivasan,
2001). A trade keeps their sum and the expectation of each, so the total cannot drift as it does
with independent coins. The trades run in a tree: each node settles a few dozen documents and
hands the one that is still fractional to its parent.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from landloom.llm.columns import let, unique_column_name, words
from landloom.llm.joins import join_group_stats
from landloom.operators.lineage import scratch_table_with_metrics, scratch_table
from landloom.operators.ordering import (
    group_sum,
    with_window_columns,
    row_number,
    running_sum,
)

MAX_REPEATS = 3
FAN_IN = 64

# Adds a ``weight`` to a table with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Weigh sources by name. Those that are not named are left out of the mix."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Deal weights out in turn to the sources, in code point order with the null source last."""

    def weigh(sources):
        ranked = with_window_columns(
            sources, [asc_nulls_last("source")], place=row_number()
        )
        weight = lit([float(each) for each in pattern])[
            (col("place") - 1) % len(pattern)
        ]
        return ranked.withColumn("weight", weight).drop("place")

    return weigh


def with_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add the ``target`` of each (source, source_size, weight), in words.

    Targets are proportional to the weights and add up to a ``share`` of all sizes, except that
    none exceeds ``max_repeats`` times its source. Sources fill up in the order of their room per
    weight. Supposing that all before one are full gives a number of words per weight for the rest,
    and the largest of these numbers is the true one.
    """
    weight = col("weight")
    room = col("source_size") * float(max_repeats)
    filled = with_window_columns(
        sources,
        [try_divide(room, weight).asc_nulls_last(), "source"],
        room_so_far=running_sum(room),
        weight_so_far=running_sum(weight),
        all_weight=group_sum(weight),
        all_size=group_sum(col("source_size")),
    )
    words_left = col("all_size") * float(share) - (col("room_so_far") - room)
    weight_left = col("all_weight") - (col("weight_so_far") - weight)
    per_weight = (
        filled.filter(weight > 0).agg(F.max(words_left / weight_left)).first()[0]
    )
    return sources.withColumn("target", F.least(room, weight * (per_weight or 0.0)))


def _pivotal_step(state: Column, rival: Column) -> Column:
    """Let a node's open document trade with the next one, and settle whichever becomes whole.

    ``mass`` is the number of words that a document is expected to add by one more copy. The winner
    takes as much of the joint mass as it can hold, and the odds keep both expectations.
    """
    holder = state["open"]
    mass = holder["mass"] + rival["mass"]
    most = F.least(holder["size"], mass)
    least = greatest(mass - rival["size"], lit(0.0))
    holder_wins = rival["coin"] * (most - least) < holder["mass"] - least

    def outcome(pair):
        winner, loser = pair[0], pair[1]
        is_full = mass >= winner["size"]
        settled = when(is_full, winner.withField("mass", winner["size"].cast("double")))
        settled = settled.otherwise(loser.withField("mass", lit(0.0)))
        still_open = when(is_full, loser.withField("mass", mass - winner["size"]))
        still_open = still_open.otherwise(winner.withField("mass", mass))
        return struct(
            still_open.alias("open"),
            array_append(state["settled"], settled).alias("settled"),
        )

    return let(
        when(holder_wins, array(holder, rival)).otherwise(array(rival, holder)), outcome
    )


def _sample_tree_level(open_docs: DataFrame, level: int, fan_in: int) -> DataFrame:
    """Settle all documents but one in each node of a level. That one has ``is_open``."""
    nodes = ceil(col("n_rows") / float(fan_in ** (level + 1)))
    coin = (
        shiftrightunsigned(xxhash64("ticket", lit(level), lit("coin")), 11) * 2.0**-53
    )
    node = pmod(xxhash64("ticket", lit(level)), nodes)
    gathered = open_docs.groupBy("source", node).agg(
        sort_array(collect_list(struct(*open_docs.columns, coin.alias("coin")))).alias(
            "all"
        )
    )
    entry_type = gathered.schema["all"].dataType.elementType.simpleString()
    entries = col("all").cast(f"array<{entry_type}>")
    start = struct(entries[0].alias("open"), F.slice(entries, 1, 0).alias("settled"))
    played = aggregate(
        F.slice(entries, 2, F.size(entries)),
        start,
        _pivotal_step,
        lambda state: array_prepend(state["settled"], state["open"]),
    )
    results = gathered.select(posexplode(played))
    return results.select("col.*", (col("pos") == 0).alias("is_open")).drop("coin")


def _round_copies(expected: DataFrame, largest_source: int, fan_in: int) -> DataFrame:
    """Turn ``copies`` and the ``mass`` of a further one into whole ``copies``."""
    settled = [expected.filter("mass = 0")]
    open_docs = expected.filter("mass > 0")
    level = 0
    while fan_in**level < largest_source:
        played = scratch_table(_sample_tree_level(open_docs, level, fan_in))
        settled.append(played.filter("NOT is_open").drop("is_open"))
        open_docs = played.filter("is_open").drop("is_open")
        level = level + 1
    one_more = (2 * col("mass") > col("size")).cast("long")
    rows = reduce(DataFrame.unionByName, settled, open_docs)
    return rows.withColumn("copies", col("copies") + one_more)


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _plan_distinct(
    docs: DataFrame,
    weighting: Weighting,
    share: float,
    max_repeats: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """The ``copies`` of each distinct row, which stands for its ``repeats`` and has their size."""
    sized = docs.select(
        _document_key().alias("identity"), F.size(words(col("text"))).alias("size")
    )
    sized = sized.groupBy("identity").agg(
        count("*").alias("repeats"), F.sum("size").alias("size")
    )
    sized = scratch_table(sized.withColumn("source", col("identity.source")))
    sources = sized.groupBy("source").agg(
        count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    sources, found = scratch_table_with_metrics(sources, largest=F.max("n_rows"))
    targets = with_source_targets(weighting(sources), share, max_repeats)
    rate = coalesce(try_divide("plan.target", "plan.source_size"), lit(0.0))
    expected = join_group_stats(
        sized, col("source"), targets.withColumnRenamed("source", "key"), "plan"
    ).select(
        xxhash64(lit(seed), "identity").alias("ticket"),
        *sized.columns,
        "plan.n_rows",
        "plan.source_size",
        "plan.target",
        when(col("size") > 0, floor(rate)).otherwise(0).alias("copies"),
        ((rate - floor(rate)) * col("size")).alias("mass"),
    )
    return _round_copies(expected, found["largest"] or 0, fan_in)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and whole ``copies``.

    Sizes are in words; ``source_targets`` explains the targets. Each document gets its source's
    rate rounded up or down. The last open document of a source goes to the nearer side, so the
    source misses its target by at most half of that document. The result depends on the rows and
    the ``seed``, and not on their order or partitions.

    The null source is a source like any other. A text without words gets no copy. Rows that agree
    in id, source and text are rounded together, and each is returned with the same ``copies``.
    """
    plan = _plan_distinct(docs, weighting, share, max_repeats, seed, fan_in)
    size = expr("size DIV repeats").alias("size")
    rows = plan.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return rows.select(
        "identity.doc_id", "source", size, "source_size", "target", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs``, each as often as ``plan_mix`` says and with its own ``doc_id``."""
    name = unique_column_name(docs, "plan")
    plan = _plan_distinct(docs, weighting, share, max_repeats, seed, FAN_IN).filter(
        "copies > 0"
    )
    plan = plan.selectExpr("identity AS key", "repeats AS n_rows", "copies")
    planned = join_group_stats(docs, _document_key(), plan, name)
    return planned.withColumn(name, explode(sequence(lit(1), f"{name}.copies"))).drop(
        name
    )
