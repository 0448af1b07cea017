"""Chat training data from dialogues, seen once through the eyes of each participant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNNAMED = "unnamed"


def participant_views(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                      text_col: str = "text", system: str = "system") -> DataFrame:
    """Render every dialogue once per participant, who becomes the assistant.

    Returns one row per participant and turn: the id, perspective (the participant), the turn
    number, role (assistant, user or system), name (of other speakers), rendered (the turn with
    its header) and trained_from (characters of the header and so masked; the rest is learnt),
    which is null where the whole turn is masked.  Only the participant's own turns are learnt.

    Turns of the ``system`` speaker are instructions, not a participant's; a dialogue of these
    alone gives no rows.  Headers can't be forged: in texts the opening ``<|`` is rendered as ``< |``, in
    names angle brackets, bars and line breaks as spaces.  Turns without a speaker belong to one called "unnamed", a null text is
    empty, and repeated turns stay.  Rows are not gathered by dialogue, so its length has no
    limit; readers sort by the turn number.
    """
    turns = turns.select(F.col(id_col), F.col(turn_col), F.coalesce(speaker_col, F.lit(UNNAMED)).alias("speaker"),
                         F.coalesce(text_col, F.lit("")).alias("content"))
    people = turns.where(F.col("speaker") != system).select(F.col(id_col).alias("_dialogue"), F.col("speaker").alias("perspective")).distinct()
    views = turns.join(people, F.col(id_col).eqNullSafe(F.col("_dialogue")))
    own = F.col("speaker") == F.col("perspective")
    role = F.when(own, "assistant").when(F.col("speaker") == system, "system").otherwise("user")
    views = views.withColumn("role_", role).withColumn("name", F.when(F.col("role_") == "user", F.col("speaker")))
    shown_name = F.regexp_replace("name", r"[<>|\r\n]+", " ")
    header = F.concat(F.lit("<|"), F.col("role_"), F.coalesce(F.concat(F.lit(" name="), shown_name), F.lit("")), F.lit("|>\n"))
    return views.select(id_col, "perspective", turn_col, F.col("role_").alias("role"), "name",
                        F.concat(header, F.replace("content", F.lit("<|"), F.lit("< |")), F.lit("\n")).alias("rendered"),
                        F.when(own, F.length(header)).alias("trained_from"))
