"""Credential detection and redaction using only built-in Spark functions.

A credential consists of an identifier, a secret and an endpoint. High-confidence matches are always
reported. Others, like a user name or a random-looking token, are *weak*: they are reported only if
an interval join finds a complementary match nearby in the same scope. A secret complements an
identifier or an endpoint. A scope ends at a blank line or a section heading.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from cellcohort.workspace import prepare_lookup, materialize

MAX_MATCH_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule: leftmost non-overlapping matches of ``pattern``, filtered by ``check``."""

    kind: str
    pattern: str
    is_secret: bool = False
    is_weak: bool = False
    check: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PIN_NAMES = "passphrase|passcode|pass|pwd|pin"
_KEY = "[A-Za-z0-9+/_-]{20,}"
_LOOKS_RANDOM = "^(?=.*[a-z])(?=.*[A-Z]).*[0-9+]"
_SERVICES = (
    r"postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?"
)
_ADDRESS = r"[\w.-]+(?::\d+)?"

# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT}{_VALUE}+",
        is_secret=True,
        check=f"^[A-Za-z_]+{_ASSIGNMENT}{_VALUE}{{6}}",
    ),
    CredentialPattern("access", "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "[0-9a-f]{24,}", is_secret=True),
    CredentialPattern(
        "key", _KEY + "={0,2}", is_secret=True, is_weak=True, check=_LOOKS_RANDOM
    ),
    CredentialPattern(
        "pin",
        rf"""(?i)(?<![a-z])(?:{_PIN_NAMES}){_ASSIGNMENT}[^\s"',;]{{4,}}""",
        is_secret=True,
        is_weak=True,
    ),
    CredentialPattern(
        "login",
        r"(?<=://)[^\s/:@]{0,256}:[^\s/@]{1,256}(?=@)",
        is_secret=True,
        is_weak=True,
    ),
    CredentialPattern(
        "user",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:u|user_?|client_?|account_?|key_?)id)"
        rf"{_ASSIGNMENT}[\w.@+-]{{2,}}",
        is_weak=True,
    ),
    CredentialPattern(
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:[a-z]+://)?{_ADDRESS}"
        rf"|\b(?:{_SERVICES})://(?:(?![^\s/@]*@){_ADDRESS})?"
        rf"|\bhttps?://(?:api\.{_ADDRESS}|(?=[^\s/@]*@))",
        is_weak=True,
    ),
)
_SCOPE_END = CredentialPattern("scope", r"\n[ \t\r]*\n|\n\[[^\]\n]{1,80}\]")
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_PAGE_SIZE = 256


def find_secrets(docs: DataFrame, max_distance: int = MAX_MATCH_DISTANCE) -> DataFrame:
    """Add or replace ``secrets``, an array of spans with ``kind``, ``start`` and ``end``.

    Each span covers a full match, with zero-based code point offsets and an exclusive end. Spans
    are sorted by start, then by ``CREDENTIAL_PATTERNS`` order. Complementary matches must be at
    most ``max_distance`` code points apart.

    Texts are scanned without truncation, and null or empty ones have no spans. Only ``text`` is
    read: all rows are preserved, including duplicates, regardless of id. Empty input returns an
    empty DataFrame.
    """
    return _with_findings(docs, max_distance, "secrets").withColumn(
        "secrets", coalesce("secrets.spans", array().cast(_SPANS_TYPE))
    )


def redact_secrets(
    docs: DataFrame,
    max_distance: int = MAX_MATCH_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each run of overlapping credential spans in ``text`` with ``placeholder``.

    Everything else, including null text, is left unchanged.
    """
    findings_col = "_" + max(docs.columns, key=len).replace(".", "_").replace("`", "_")
    gaps = col(findings_col)["gaps"]

    def redact_text(pages: Column) -> Column:
        return array_join(
            transform(gaps, lambda gap: _extract_span_text(pages, gap)), placeholder
        )

    # substring scans from the start of its input, so use short pages to keep repeated calls cheap.
    pages = regexp_extract_all("text", lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)
    redacted = when(gaps.isNotNull(), transform(array(pages), redact_text)[0])
    annotated = _with_findings(docs, max_distance, findings_col)
    return annotated.withColumn("text", coalesce(redacted, "text")).drop(findings_col)


def _with_findings(docs: DataFrame, max_distance: int, output_col: str) -> DataFrame:
    """Add a struct of the text's ``spans`` and the ``gaps`` around them; null if it has no spans.

    Every finding requires a long token or a named secret. Texts with neither bypass the shuffle.
    """
    text, docs = col("text"), docs.drop(output_col)
    has_assignment = (text.contains(":") | text.contains("=")) & text.rlike(
        f"(?i)(?:{_SECRET_NAMES}|{_PIN_NAMES}){_ASSIGNMENT}|://[^\\s/@]*@"
    )
    is_candidate = coalesce(has_assignment | text.rlike(_KEY), lit(False))
    candidates = materialize(docs.where(is_candidate))
    findings = _collect_spans(
        _filter_reportable_matches(
            materialize(_find_pattern_matches(candidates)), max_distance
        )
    )
    findings = prepare_lookup(findings.select(struct("*").alias(output_col)))
    annotated = candidates.join(
        findings, _text_digest() == col(output_col)["digest"], "left"
    )
    return annotated.unionByName(docs.where(~is_candidate), allowMissingColumns=True)


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match in each distinct text, with its offsets and scope.

    ``number`` is the pattern's index in ``CREDENTIAL_PATTERNS``.
    """

    def extract_matches(pattern_index: int, rule: CredentialPattern) -> Column:
        matches = regexp_extract_all("text", lit(rule.pattern), 0).alias("found")
        return transform(
            arrays_zip(split("text", rule.pattern).alias("before"), matches),
            lambda match, ordinal: struct(
                lit(pattern_index).alias("number"),
                ordinal.alias("ordinal"),
                length(match["before"]).alias("skipped"),
                length(match["found"]).alias("length"),
                match["found"].rlike(rule.check).alias("passes"),
            ),
        )

    all_matches = concat(
        *(
            extract_matches(*entry)
            for entry in enumerate([*CREDENTIAL_PATTERNS, _SCOPE_END])
        )
    )
    pattern_window = Window.partitionBy("digest", "number").orderBy("ordinal")
    text_window = Window.partitionBy("digest").orderBy("start")
    is_scope_end = col("number") == len(CREDENTIAL_PATTERNS)
    return (
        docs.select(
            _text_digest().alias("digest"), length("text").alias("size"), "text"
        )
        .select("digest", "size", inline(all_matches))
        .dropna(subset="length")
        .distinct()
        .repartition("digest")
        .withColumn(
            "end",
            F.sum(col("skipped") + col("length")).over(pattern_window).cast("int"),
        )
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_end).over(text_window))
        .where(col("passes") & ~is_scope_end)
        .select("digest", "size", "scope", "number", "start", "end")
    )


def _pattern_field(field: str) -> Column:
    return lit([getattr(rule, field) for rule in CREDENTIAL_PATTERNS])[col("number")]


def _filter_reportable_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Keep strong matches, and weak ones with a complementary match within ``max_distance``.

    Start and end offsets are bucketed by that distance, so the interval join compares each match
    only with the few in the same or adjacent buckets.
    """
    start_bin, end_bin = (
        floor(col(bound) / max(max_distance, 1)) for bound in ("start", "end")
    )
    classified = matches.withColumn("is_secret", _pattern_field("is_secret"))
    weak = classified.where(_pattern_field("is_weak")).withColumn(
        "stretch", explode(array(start_bin, end_bin))
    )
    others = classified.withColumn(
        "stretch", explode(array(start_bin - 1, start_bin, end_bin, end_bin + 1))
    )
    distance = greatest(
        col("weak.start") - col("other.end"), col("other.start") - col("weak.end")
    )
    join_conditions = [
        *(
            col(f"weak.{key}") == col(f"other.{key}")
            for key in ("digest", "scope", "stretch")
        ),
        col("weak.is_secret") != col("other.is_secret"),
        distance.between(0, max_distance),
    ]
    confirmed = weak.alias("weak").join(
        others.alias("other"), join_conditions, "left_semi"
    )
    return matches.where(~_pattern_field("is_weak")).unionByName(
        confirmed.select(matches.columns).distinct()
    )


def _collect_spans(matches: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("digest", "size")
        .orderBy("start", "number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_end = col("covered")
    start = col("start")

    def make_gap(gap_start: Column, gap_end: Column) -> Column:
        return struct(gap_start.alias("start"), gap_end.alias("end"))

    is_run_start = covered_end.isNull() | (covered_end < start)
    gaps = collect_list(
        when(is_run_start, make_gap(coalesce(covered_end, lit(0)), start))
    )
    spans = collect_list(
        struct("start", "number", "end", _pattern_field("kind").alias("kind"))
    )
    return (
        matches.withColumn("covered", F.max("end").over(preceding_window))
        .groupBy("digest", "size")
        .agg(
            transform(
                sort_array(spans),
                lambda span: struct(
                    *(span[key].alias(key) for key in ("kind", "start", "end"))
                ),
            ).alias("spans"),
            array_append(sort_array(gaps), make_gap(F.max("end"), col("size"))).alias(
                "gaps"
            ),
        )
    )


def _extract_span_text(pages: Column, span: Column) -> Column:
    first_page, last_page = (
        (span[bound] / _PAGE_SIZE).cast("int") for bound in ("start", "end")
    )
    page_text = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substring(
        page_text, span["start"] % _PAGE_SIZE + 1, span["end"] - span["start"]
    )
