"""URL filtering with allow and block rules on host and path patterns, using only built-in Spark functions.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least frequent among the
URLs. URLs are joined to this index on their tokens, and regular expressions are evaluated only for those candidates.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from hitcurve.workspace import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_SEPARATOR_PATTERN = r"[^A-Za-z0-9]+"
# A rule token that must match a whole URL token, because it is next to neither a wildcard nor the open end of the path.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Every URL has the empty token, which is the index key for rules without a literal token.
_CATCH_ALL_TOKEN = ""

_BYTES_PER_RULE = 100
_SALT_BUCKETS = 16


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (action, host, path) rules."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``host``, ``path``, the best matching ``rule`` (or null) and ``verdict`` per ``page_id`` and ``url``.

    ``rules`` has the columns ``action``, ``host`` and ``path``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path, with ``*`` as a wildcard. The longest matching rule applies, and ties go to
    ``block``. If no rule matches, the verdict is ``default``. Rules without a host, or with an action other than
    ``allow`` or ``block``, are ignored. A null rule path matches all paths.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path follows it
    up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Input rows are deduplicated, a null
    ``page_id`` is treated like any other id, and other columns are ignored.

    Rule sets of up to ``max_broadcast_bytes`` are broadcast. Larger ones use a shuffle join with salted keys.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host_and_path = concat("host", "path")
    tokens = array_union(
        split(host_and_path, _TOKEN_SEPARATOR_PATTERN), lit([_CATCH_ALL_TOKEN])
    )
    url_tokens = pages.select(
        "page_id", "url", _ascii_lower(host).alias("host"), path.alias("path")
    )
    url_tokens = url_tokens.withColumn("token", explode(tokens))

    compiled_rules = _compile_rules(rules)
    estimated_bytes = F.sum(
        octet_length("pattern") + 2 * octet_length("rule") + _BYTES_PER_RULE
    )
    if (compiled_rules.agg(estimated_bytes).first()[0] or 0) <= max_broadcast_bytes:
        rule_tokens = broadcast(
            compiled_rules.select(explode("tokens").alias("token")).distinct()
        )
        index = index_rules(
            compiled_rules, url_tokens.join(rule_tokens, "token", "semi")
        )
        candidates = url_tokens.join(broadcast(index), "token", "left")
    else:
        index = index_rules(compiled_rules, url_tokens).withColumn(
            "salt", explode(lit(list(range(_SALT_BUCKETS))))
        )
        salted = url_tokens.withColumn(
            "salt", pmod(F.hash("page_id", "url"), lit(_SALT_BUCKETS))
        )
        candidates = salted.join(index, ["token", "salt"], "left")

    rule_match = when(
        rlike(host_and_path, "pattern"), struct(length("rule"), "action", "rule")
    )
    return (
        candidates.filter(col("rule").isNotNull() | (col("token") == _CATCH_ALL_TOKEN))
        .groupBy("page_id", "url", "host", "path")
        .agg(F.max(rule_match).alias("best"))
        .withColumns(
            {"rule": col("best.rule"), "verdict": coalesce("best.action", lit(default))}
        )
        .drop("best")
    )


def index_rules(compiled_rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by whichever of its ``tokens`` is least frequent in ``url_tokens.token``."""
    index = (
        compiled_rules.withColumn("token", explode("tokens"))
        .join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy("action", "rule", "pattern")
        .agg(
            min_by(
                "token", struct(zeroifnull("count"), -length("token"), "token")
            ).alias("token")
        )
    )
    return materialize(index, "url-rules")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each valid rule into its ``action``, ``rule`` text, host and path regex ``pattern``, and ``tokens``."""

    def to_regex(glob: Column, wildcard: str) -> Column:
        escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
        return replace(escaped, lit("*"), lit(wildcard))

    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    pattern = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        to_regex(path, ".*"),
    )
    literals = regexp_extract_all(
        concat_ws("/", host, path), lit(_WHOLE_TOKEN_PATTERN), 0
    )
    return rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        "action",
        concat(host, path).alias("rule"),
        pattern.alias("pattern"),
        array_union(literals, lit([_CATCH_ALL_TOKEN])).alias("tokens"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
