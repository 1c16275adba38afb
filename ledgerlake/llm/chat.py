"""Training dialogues for every speaker of a conversation.

A conversation between several people teaches as many roles as it has speakers:
it is rendered once for each of them, with that speaker as the assistant and
all others as named users, and only the assistant's words carry loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A conversation is rendered in parts of this many turns, so that no row grows without bound.
TURNS_PER_PART = 512
# Speakers that give instructions instead of taking part.
SYSTEM_SPEAKERS = ("system",)
NAMELESS = "unknown"


def speaker_views(turns: DataFrame, turns_per_part: int = TURNS_PER_PART, system_speakers: tuple[str, ...] = SYSTEM_SPEAKERS) -> DataFrame:
    """One dialogue for each conversation and speaker.

    ``turns`` has conv_id, turn, role (the speaker) and text; other columns are
    ignored.  Returns

    * ``conv_id``, ``speaker`` and ``part``: conversations of more than
      ``turns_per_part`` turns continue in further parts,
    * ``messages``: role (assistant, user or system), name and content in order,
    * ``rendered``: the messages as one text, in which ``<|`` of a message reads ``<||``,
    * ``trained``: the stretches (start, length), in characters of ``rendered``,
      that the assistant wrote.

    Repeated turns count once.  A turn without a speaker belongs to
    ``unknown``, one without a text is empty, and those without a number come
    first.  Several texts of one turn follow each other in order of speaker and
    text.  A conversation of system turns alone has no speakers and no rows.
    """
    said = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).cast("bigint").alias("part"),
        "turn",
        F.coalesce("role", F.lit(NAMELESS)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    speakers = said.filter(~F.col("speaker").isin(*system_speakers)).select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("viewer")).distinct()
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), "speaker", "text"))).alias("said"))
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))

    role = lambda m: F.when(m["speaker"].isin(*system_speakers), "system").when(m["speaker"] == F.col("viewer"), "assistant").otherwise("user")
    messages = F.transform("said", lambda m: F.struct(role(m).alias("role"), m["speaker"].alias("name"), m["text"].alias("content")))
    # No text or name can pass for a marker: "<|" is written with a second bar, and names keep neither bars nor white space.
    plain_name = lambda m: F.regexp_replace(m["name"], r"[<|>\s]+", "_")
    opening = lambda m: F.concat(F.lit("<|"), m["role"], F.when(m["role"] == "user", F.concat(F.lit(" name="), plain_name(m))).otherwise(""), F.lit("|>\n"))
    content = lambda m: F.replace(m["content"], F.lit("<|"), F.lit("<||"))
    closing = "<|end|>\n"
    views = views.select("conv_id", F.col("viewer").alias("speaker"), "part", messages.alias("messages"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        "messages",
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(opening(m)) + F.length(content(m)) + len(closing)).alias("at"),
            F.when(
                m["role"] == "assistant",
                F.concat(done["spans"], F.array(F.struct((done["at"] + F.length(opening(m))).alias("start"), F.length(content(m)).alias("length")))),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    rendered = F.array_join(F.transform("messages", lambda m: F.concat(opening(m), content(m), F.lit(closing))), "")
    return views.select("conv_id", "speaker", "part", "messages", rendered.alias("rendered"), spans.alias("trained"))
