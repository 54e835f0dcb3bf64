"""Log template mining: learn templates from raw lines without prior knowledge of their format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.operators.relational import spread
from faultcast.sources.workspace import materialize

WILDCARD = "<*>"

# Unicode private-use characters that serve as placeholders for a value and a variable word.
_VALUE, _WORD = "\ue000", "\ue001"
# A candidate value is one or more alphanumeric tokens, each containing a digit, joined by separators.
# Placeholder characters in the input also match as values, so they cannot collide with inserted ones.
_VALUE_TOKEN_PATTERN = r"(?=\p{L}*+\p{N})[\p{L}\p{N}]++"
_VALUE_PATTERN = rf"(?<![\p{{L}}\p{{N}}])-?{_VALUE_TOKEN_PATTERN}(?:[-.:, ]{_VALUE_TOKEN_PATTERN})*+|[{_VALUE}{_WORD}]"
_WORD_BOUNDARY_PATTERN = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"
_WHOLE_LINE_POSITION = -1


def mine_templates(
    lines: DataFrame, *, min_variants: int = 4, min_lines: int = 10
) -> DataFrame:
    """Group distinct, non-null lines by a learned ``template`` whose variable parts are ``<*>``.

    Lines are first grouped by skeleton: the line with all values containing digits masked. A word
    is then treated as a variable, such as a task name, if it mostly occurs at positions where
    otherwise identical skeletons have at least ``min_variants`` distinct words. Finally, a masked
    value is restored if the template has at least ``min_lines`` lines and it is the same in all.

    Returns the templates with a stable ``template_id``, ``n_lines``, ``n_wordings`` (the number of
    merged skeletons), and the ``first_event_id`` and its line as an ``example``.
    """
    position_stats = materialize(
        _aggregate_wordings(lines.filter(F.col("line").isNotNull()))
    )
    skeletons = (
        position_stats.filter(F.col("place") == _WHOLE_LINE_POSITION)
        .select("wording", "n_lines", "first.*")
        .select("*", _extract_skeleton())
    )
    masked_skeletons = _mask_variable_words(skeletons, min_variants)
    shape_lookup = materialize(
        masked_skeletons.withColumn("shape_id", F.xxhash64("shape"))
    )
    shape_stats = (
        skeletons.join(shape_lookup, "wording")
        .groupBy("shape_id", "shape")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_wordings"),
            F.min("event_id").alias("event_id"),
            F.min_by("line", "event_id").alias("line"),
        )
    )

    constant_positions = F.when(F.col("n_lines") >= min_lines, F.col("constant_places"))
    return (
        shape_stats.join(
            _find_constant_positions(position_stats, shape_lookup), "shape_id", "left"
        )
        .groupBy(_render_template(constant_positions).alias("template"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_wordings").alias("n_wordings"),
            F.min("event_id").alias("first_event_id"),
            F.min_by("line", "event_id").alias("example"),
        )
        .select(F.xxhash64("template").alias("template_id"), "*")
    )


def _aggregate_wordings(lines: DataFrame) -> DataFrame:
    """Aggregate lines by skeleton hash (``wording``) and value position (``place``) in one pass.

    ``low`` and ``high`` are the min and max value hashes at each position. One extra row per
    skeleton holds its ``first`` line.
    """
    position = F.col("pos") + _WHOLE_LINE_POSITION
    value_hash = F.xxhash64("col")
    example_line = F.when(
        position == _WHOLE_LINE_POSITION, F.struct("event_id", "line")
    )
    return (
        lines.withColumn("wording", F.xxhash64(_extract_skeleton()))
        .select(
            "wording",
            "event_id",
            "line",
            F.posexplode(F.array_prepend(_extract_values(), "")),
        )
        .select(
            "wording",
            position.alias("place"),
            value_hash.alias("value"),
            example_line.alias("first"),
        )
        .groupBy("wording", "place")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.min("first").alias("first"),
        )
    )


def _extract_skeleton() -> Column:
    return F.regexp_replace("line", _VALUE_PATTERN, _VALUE).alias("skeleton")


def _extract_values() -> Column:
    return F.regexp_extract_all("line", F.lit(_VALUE_PATTERN), 0)


def _mask_variable_words(skeletons: DataFrame, min_variants: int) -> DataFrame:
    """Map each ``wording`` to its ``shape``: the skeleton with variable words masked."""
    # A token's context is the rest of its skeleton. XOR-ing the token's hash out of the combined
    # hash gives a context key in constant time, so the cost is linear in line length.
    token_hashes = F.transform(
        "tokens", lambda token, position: F.xxhash64(token, position)
    )
    combined_hash = F.aggregate(
        token_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    context_hash = F.xxhash64(
        "place", F.col("whole").bitwiseXOR(F.xxhash64("token", "place"))
    )
    tokens = (
        spread(skeletons, "wording")
        .withColumn("tokens", F.split("skeleton", _WORD_BOUNDARY_PATTERN))
        .select("wording", "n_lines", "tokens", combined_hash.alias("whole"))
        .select(
            "wording",
            "n_lines",
            "whole",
            F.posexplode("tokens").alias("place", "token"),
        )
        .withColumn("context", context_hash)
    )

    words = tokens.filter(F.col("token").rlike(r"\A\p{L}"))
    variable_contexts = (
        words.groupBy("context").count().filter(F.col("count") >= min_variants)
    )
    n_variable_occurrences = F.sum(F.when(F.col("count").isNotNull(), F.col("n_lines")))
    variable_words = (
        words.join(variable_contexts, "context", "left")
        .groupBy("token")
        .agg((2 * n_variable_occurrences > F.sum("n_lines")).alias("variable"))
        .filter("variable")
    )

    masked_token = F.when(F.col("variable"), _WORD).otherwise(F.col("token"))
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("place", masked_token.alias("token")))
    )
    return (
        tokens.join(variable_words, "token", "left")
        .groupBy("wording")
        .agg(F.array_join(sorted_tokens["token"], "").alias("shape"))
    )


def _find_constant_positions(
    position_stats: DataFrame, shape_lookup: DataFrame
) -> DataFrame:
    """Find the positions whose value is constant across all lines of each ``shape_id``."""
    return (
        position_stats.filter(F.col("place") != _WHOLE_LINE_POSITION)
        .join(shape_lookup, "wording")
        .groupBy("shape_id", "place")
        .agg((F.min("low") == F.max("high")).alias("constant"))
        .filter("constant")
        .groupBy("shape_id")
        .agg(F.collect_list("place").alias("constant_places"))
    )


def _render_template(constant_positions: Column) -> Column:
    """Render ``shape`` with wildcards, restoring the values from ``line`` at constant positions."""

    def render_value(value: Column, position: Column) -> Column:
        return F.when(F.array_contains(constant_positions, position), value).otherwise(
            WILDCARD
        )

    text_parts = F.split(F.replace("shape", F.lit(_WORD), F.lit(WILDCARD)), _VALUE)
    rendered_parts = F.zip_with(
        text_parts,
        F.transform(_extract_values(), render_value),
        lambda text, value: F.concat_ws("", text, value),
    )
    return F.array_join(rendered_parts, "")
