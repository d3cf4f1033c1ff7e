"""Learning message patterns such as ``INFO session <*> opened`` from the logs themselves.

Three kinds of word are taken to be variable:

1. Fault codes, and words with a digit.
2. Words that almost no line of the fleet has, such as random tokens.
3. Runs of words, such as part names, in which many messages differ that agree everywhere else.
   This step is repeated until it finds no further variable place in any message.

Each line is only reduced to the digest of its *shape*, in which all numbers read 0. The learning
works on the distinct shapes, and finds agreeing ones by grouping on a hash, not pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.operators.events import LINE_KEY, with_event_timestamp
from faultlog.operators.lookup import join_lookup
from faultlog.runtime.scratch import materialize

WILDCARD = "<*>"
UNREADABLE = "<unreadable>"

_MIN_FIXED_WORDS = 2


def mine_log_patterns(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Assign every distinct line to a learned ``pattern``, with a stable ``pattern_id``."""
    line_shapes, patterns = learn_patterns(lines, log_format=log_format)
    return join_lookup(line_shapes, patterns, ["shape_id"]).select(
        *LINE_KEY, "event_ts", F.xxhash64("pattern").alias("pattern_id"), "pattern"
    )


def learn_patterns(
    lines: DataFrame,
    min_word_lines: int = 3,
    min_variants: int = 4,
    log_format: LogFormat = STANDARD_FORMAT,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines with ``event_ts`` and ``shape_id``, and each shape's ``pattern``.

    Args:
        lines: Log lines. For lines without a timestamp, the entire line is used as the message.
        min_word_lines: Words that occur in fewer lines than this are treated as variable.
        min_variants: A span is variable if at least this many messages differ only in that span.
        log_format: The format of the log lines.
    """
    text = F.when(F.isnull("event_ts"), F.col("line")).otherwise(log_format.message())
    shape = F.coalesce(F.regexp_replace(text, "[0-9]+", "0"), F.lit(UNREADABLE))
    parsed = with_event_timestamp(lines, log_format).withColumn("shape", shape)
    parsed = parsed.withColumn("shape_id", F.unhex(F.md5("shape")))
    line_shapes = materialize(
        parsed.select(*LINE_KEY, "event_ts", "shape_id").distinct()
    )

    distinct_shapes = parsed.select("shape_id", "shape").distinct()
    shapes = distinct_shapes.select(
        "shape_id", _masked_words(log_format).alias("words")
    )
    shapes = materialize(
        shapes.join(line_shapes.groupBy("shape_id").count(), "shape_id")
    )
    patterns = materialize(_mask_rare_words(shapes, min_word_lines))
    while True:
        updates = materialize(
            _mask_varying_run(patterns.select("pattern").distinct(), min_variants)
        )
        if updates.isEmpty():
            return line_shapes, patterns
        joined = join_lookup(patterns, updates, ["pattern"], "left")
        pattern = F.coalesce("wider", "pattern").alias("pattern")
        patterns = materialize(joined.select("shape_id", pattern))


def _masked_words(log_format: LogFormat) -> Column:
    """Tokenize ``shape``, replacing fault codes and words containing a digit with wildcards."""
    text = F.regexp_replace("shape", log_format.code_pattern, f"({WILDCARD})")
    text = F.regexp_replace(text, r"(?<!\S)[^\s0-9]*+[0-9]\S*", WILDCARD)
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def _mask_rare_words(shapes: DataFrame, min_lines: int) -> DataFrame:
    """Build each shape's initial pattern by masking rare words.

    A message consisting mostly of rare words is treated as a new message type and left as is.
    """
    counts = shapes.select(F.explode(F.array_distinct("words")).alias("word"), "count")
    vocab = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= min_lines)
    )
    words = shapes.selectExpr("shape_id", "posexplode(words) AS (place, word)")
    masked_word = F.when(F.isnull("n"), WILDCARD).otherwise(F.col("word")).alias("word")
    masked = (
        join_lookup(words, vocab, ["word"], "left")
        .groupBy("shape_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", masked_word)))["word"].alias(
                "masked"
            ),
            F.expr("2 * count(n) >= count(*) AS mostly_known"),
        )
        .filter("mostly_known")
    )
    pattern = _join_pattern_words(F.coalesce("masked", "words"))
    return shapes.join(masked, "shape_id", "left").select(
        "shape_id", pattern.alias("pattern")
    )


def _mask_varying_run(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Mask one variable span per pattern, returning only the patterns that were updated.

    The first word, normally the log level, is never masked. At least as many literal words must
    remain as are masked.
    """
    patterns = patterns.selectExpr(
        "pattern", "md5(pattern) AS id", "split(pattern, ' ') AS words"
    )
    words = patterns.selectExpr(
        "id", "size(words) AS n_words", "posexplode(words) AS (start, word)"
    )

    # A span's context is a hash of its prefix, indexed from the start, and a hash of its suffix,
    # indexed from the end, so spans of different lengths can share a context.
    forward = Window.partitionBy("id").orderBy("start")
    backward = Window.partitionBy("id").orderBy(F.desc("start"))
    is_literal = ~F.col("word").contains(WILDCARD)

    def build_context(window: WindowSpec, position_expr: str) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        digest = F.bit_xor(F.xxhash64("word", F.expr(position_expr))).over(preceding)
        n_fixed = F.count_if(is_literal).over(preceding)
        return F.struct(digest.alias("digest"), n_fixed.alias("n_fixed"))

    def find_branch_points(key: str, window: WindowSpec) -> DataFrame:
        """Find words at or next to which enough patterns with a common prefix or suffix diverge."""
        bigram_hash = F.xxhash64("word", F.lead("word").over(window)).alias("way")
        by_context = contexts.select(key, bigram_hash).groupBy(key)
        is_fork = F.expr(
            f"count(*) >= {min_variants} AND min(way) < max(way) AS is_fork"
        )
        return join_lookup(
            contexts, by_context.agg(is_fork).filter("is_fork"), [key], "left_semi"
        )

    context_cols = {
        "before": build_context(forward, "start"),
        "after": build_context(backward, "n_words - start"),
    }
    contexts = materialize(words.withColumns(context_cols))
    starts = (
        find_branch_points("before", forward)
        .filter("start > 0")
        .select("id", "start", "word", "before")
    )
    ends = find_branch_points("after", backward).selectExpr(
        "id", "start AS last", "after"
    )
    spans = materialize(
        starts.join(ends, "id")
        .withColumn("extra", F.expr("last - start"))
        .filter(
            f"before.n_fixed + after.n_fixed >= greatest({_MIN_FIXED_WORDS}, extra + 1)"
        )
        .filter("extra >= 0")
    )
    masked_words = F.concat(
        F.expr("slice(words, 1, run.start)"),
        F.array(F.lit(WILDCARD)),
        F.expr("slice(words, run.start + run.extra + 2, size(words))"),
    )
    pattern_spans = patterns.join(_choose_runs(spans, min_variants), "id")
    return pattern_spans.select(
        "pattern", _join_pattern_words(masked_words).alias("wider")
    )


def _choose_runs(spans: DataFrame, min_variants: int) -> DataFrame:
    """Select each pattern's narrowest variable span as ``run``.

    A (prefix, suffix) context is deferred while any of its patterns has a narrower candidate,
    since the narrower span may account for all of the variation.
    """
    keys = ["before", "after"]
    context_stats = spans.groupBy(keys).agg(
        F.count("*").alias("n"), F.max("extra").alias("width")
    )
    unmasked = spans.filter((F.col("extra") > 0) | (F.col("word") != WILDCARD))
    candidates = join_lookup(
        unmasked, context_stats.filter(F.col("n") >= min_variants), keys
    )
    is_narrowest = F.col("width") == F.min("width").over(Window.partitionBy("id"))
    candidates = candidates.withColumn("is_narrowest", is_narrowest)
    ready = (
        candidates.groupBy(keys)
        .agg(F.bool_and("is_narrowest").alias("ready"))
        .filter("ready")
    )
    best_span = F.expr("min_by(struct(start, extra), struct(-n, extra, start)) AS run")
    return (
        join_lookup(candidates, ready, keys, "left_semi").groupBy("id").agg(best_span)
    )


def _join_pattern_words(words: Column) -> Column:
    """Join words into a pattern string, collapsing consecutive wildcards."""
    return F.regexp_replace(F.array_join(words, " "), r"(?<!\S)<\*> (?=<\*>(?!\S))", "")
