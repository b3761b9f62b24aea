"""Build conversations in reply order from messages that quote each other.

Replies often repeat what they answer, line by line after one ``>`` per level.
Every run of lines at one level is a quoted passage. It and each of its lines are
normalised, hashed and looked up among the earlier messages of the conversation:
their whole own text, their paragraphs and their lines. Of the lowest level that
is found at all, the newest message that holds the most lines is the one being
answered; a passage held whole counts for all its lines, however they were broken.
Quotes are then dropped, and the messages of one exchange stand together, each
after the one it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectlake.operators.numbering import number_rows
from inspectlake.workspace import stored

QUOTE_MARKS = r"^([ \t]*>)+"
QUOTED_LINE = r"(?m)^[ \t]*>.*(\n|\z)"
MESSAGES_PER_ROW = 1_000
#: Turns are looked through in blocks of two to this power.
BLOCK_BITS = 12
NO_TURN = (1 << 63) - 1
KEY = ["conv_id", "turn", "message"]


def _normal(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def own_text(text: Column) -> Column:
    """The text without its quoted lines and outer white space."""
    return F.regexp_replace(F.regexp_replace(text, QUOTED_LINE, ""), r"^\s+|\s+\z", "")


def quoted_parts(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, message, level, hash, lines): the passages quoted at one level, and each of their lines.

    ``lines`` has the hashes of the lines that a part consists of.
    """
    quoting = messages.where(F.col("text").rlike(r"(?m)^[ \t]*>"))
    lines = quoting.select(*KEY, F.posexplode(F.split("text", "\n")).alias("line", "raw"))
    marks = F.regexp_extract("raw", QUOTE_MARKS, 0)
    lines = lines.select(
        *KEY,
        "line",
        F.length(F.regexp_replace(marks, r"[^>]", "")).alias("level"),
        F.regexp_replace("raw", QUOTE_MARKS, "").alias("said"),
    )
    # A message's lines as one array; each passage starts where the level changes.
    by_message = lines.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("line", "level", "said"))).alias("lines"))
    runs = F.aggregate(
        "lines",
        F.lit([]).cast("array<struct<level: int, said: array<string>>>"),
        lambda done, line: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).level == line.level),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        line.level.alias("level"),
                        F.concat(F.try_element_at(done, F.lit(-1)).said, F.array(line.said)).alias("said"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(F.struct(line.level.alias("level"), F.array(line.said).alias("said"))))),
    )
    passages = by_message.select(*KEY, F.explode(runs).alias("run")).select(
        *KEY,
        F.col("run.level").alias("level"),
        _normal(F.concat_ws(" ", "run.said")).alias("passage"),
        F.filter(F.transform("run.said", _normal), lambda line: line != "").alias("lines"),
    )
    hashed = passages.where("level > 0 AND passage <> ''").select(
        *KEY,
        "level",
        F.sha2("passage", 256).alias("hash"),
        F.array_distinct(F.transform("lines", lambda line: F.sha2(line, 256))).alias("lines"),
    )
    whole = F.array(F.struct("hash", "lines"))
    single = F.transform("lines", lambda line: F.struct(line.alias("hash"), F.array(line).alias("lines")))
    return hashed.select(*KEY, "level", F.explode(F.array_union(whole, single)).alias("part")).select(
        *KEY, "level", "part.hash", "part.lines"
    )


def most_lines(held: DataFrame) -> DataFrame:
    """(conv_id, turn, message, best): per quoting message, the newest of those that hold most of its lines."""
    lines = held.select(*KEY, "reply_to", "answered", F.explode("lines").alias("line"))
    counted = lines.groupBy(*KEY, "reply_to", "answered").agg(F.count_distinct("line").alias("n"))
    return counted.groupBy(*KEY).agg(F.max(F.struct("n", "reply_to", "answered")).alias("best"))


def link_replies(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, message, reply_to, answered): the earlier message that each quoting message answers."""
    quoted = quoted_parts(messages)
    quoting = quoted.select("conv_id").distinct()
    own = own_text(F.col("text"))
    parts = F.array_union(
        F.array(own), F.array_union(F.split(own, r"\n\s*\n"), F.split(own, "\n"))
    )
    originals = (
        messages.join(quoting, "conv_id", "left_semi")
        .select("conv_id", F.col("turn").alias("reply_to"), F.col("message").alias("answered"), F.explode(parts).alias("part"))
        .select("conv_id", "reply_to", "answered", F.sha2(_normal(F.col("part")), 256).alias("hash"))
        .distinct()
    )
    one_a_turn = originals.groupBy("conv_id", "hash", "reply_to").agg(F.min("answered").alias("answered"))
    found = newest_before(quoted, one_a_turn)
    lowest = F.min("level").over(Window.partitionBy(*KEY))
    found = stored(found.withColumn("_lowest", lowest).where("level = _lowest").drop("level", "_lowest"))
    if found.isEmpty():
        return found.select(*KEY, "reply_to", "answered")

    # The newest holder of some line that holds all the others too is the answer: a newer message lacks that line.
    asked = found.select(*KEY, "hash", "lines").distinct()
    holders = found.select(*KEY, "reply_to", "answered").distinct()
    likely = asked.join(holders, KEY).join(originals, ["conv_id", "hash", "reply_to", "answered"], "left_semi")
    wanted = asked.select(*KEY, F.explode("lines").alias("line")).groupBy(*KEY)
    best = stored(most_lines(likely).join(wanted.agg(F.count_distinct("line").alias("wanted")), KEY))
    # Only where no holder has all lines are the lines paired with every earlier message that has them.
    mixed = asked.join(best.where("best.n < wanted"), KEY, "left_semi")
    paired = mixed.join(originals, ["conv_id", "hash"]).where("reply_to < turn")
    either = best.drop("wanted").unionByName(most_lines(paired)).groupBy(*KEY).agg(F.max("best").alias("best"))
    return either.select(*KEY, "best.reply_to", "best.answered")


def newest_before(quoted: DataFrame, originals: DataFrame) -> DataFrame:
    """``quoted`` parts with the newest original of the same hash before their turn; those without one go.

    A phrase may be said and quoted any number of times in one conversation, so
    rows are never paired: turns are cut into blocks, each part looks back
    within its block, and the newest original of all earlier blocks is carried in.
    """
    original = F.struct("reply_to", "answered")
    events = originals.select("conv_id", "hash", F.col("reply_to").alias("turn"), original.alias("original")).unionByName(
        quoted, allowMissingColumns=True
    )
    events = events.withColumn("_block", F.shiftright("turn", BLOCK_BITS))
    block = ["conv_id", "hash", "_block"]
    # Ranges by value leave out originals of the quoting turn.
    within = Window.partitionBy(*block).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id", "hash").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*block).agg(F.max("original").alias("_last"))
    carried = carried.withColumn("_last", F.max("_last").over(earlier))
    seen = events.withColumn("_seen", F.max("original").over(within)).where("message IS NOT NULL")
    found = seen.join(carried, block).withColumn("_found", F.coalesce("_seen", "_last")).where("_found IS NOT NULL")
    return found.select(*KEY, "level", "hash", "lines", "_found.reply_to", "_found.answered")


def with_first_message(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``reply_to`` and ``first``: the (turn, message) that began the exchange, for the rest their own."""
    links = stored(links)
    own = F.struct("turn", "message")
    # Each round doubles how far a message looks back, so a chain of n replies takes log2(n) rounds.
    above = F.struct(F.col("reply_to").alias("turn"), F.col("answered").alias("message"))
    reach = links.select("conv_id", own.alias("own"), above.alias("first"), F.lit(True).alias("moved"))
    while not reach.where("moved").isEmpty():
        upper = reach.select("conv_id", F.col("own").alias("first"), F.col("first").alias("_further"))
        joined = reach.join(upper, ["conv_id", "first"], "left")
        further = F.coalesce("_further", "first").alias("first")
        reach = stored(joined.select("conv_id", "own", further, F.col("_further").isNotNull().alias("moved")))
    firsts = reach.select("conv_id", "own.turn", "own.message", "first")
    placed = messages.join(links.join(firsts, KEY), KEY, "left")
    return placed.withColumn("first", F.coalesce("first", own))


def build_conversations(chats: DataFrame, per_row: int = MESSAGES_PER_ROW) -> DataFrame:
    """Conversations without quotes, in reply order.

    ``chats`` needs conv_id (never null), turn, role and text; other columns are ignored.
    Returns conv_id, part and messages, an array of (role, content, turn,
    reply_to). Conversations over ``per_row`` messages continue in further
    parts. Exact repeats of a row count once; null texts are empty, null roles
    stay null, and messages without a turn come last. A passage that matches no
    earlier message of its conversation is dropped without a link.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("turn")
    plain = chats.select("conv_id", turn, "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    messages = plain.withColumn("message", F.sha2(F.concat_ws("\0", F.coalesce("role", F.lit("\1")), "text"), 256))
    placed = with_first_message(messages, link_replies(messages))
    content = own_text(F.col("text")).alias("content")
    numbered = number_rows(
        placed.select("conv_id", "first", "turn", "message", "role", "reply_to", content),
        ["conv_id", "first", "turn", "message"],
        "_number",
    ).withColumn("turn", F.nullif("turn", F.lit(NO_TURN)))
    first = numbered.groupBy("conv_id").agg(F.min("_number").alias("_first"))
    message = F.struct("_number", "role", "content", "turn", "reply_to")
    return (
        numbered.join(first, "conv_id")
        .groupBy("conv_id", F.floor((F.col("_number") - F.col("_first")) / per_row).cast("long").alias("part"))
        .agg(F.sort_array(F.collect_list(message)).alias("_messages"))
        .select("conv_id", "part", F.transform("_messages", lambda m: m.dropFields("_number")).alias("messages"))
    )
