"""Detection and redaction of personal data, in built-in functions only.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. They are also the seeds from
which `bootstrapping` learns the contexts that announce identifiers of any other form.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    forall,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    nvl,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from reelrank.llm.bootstrapping import (
    BootstrapConfig,
    select_trusted_patterns,
    add_context_patterns,
)
from reelrank.llm.corpus import DOCUMENT_KEY, select_keyed_texts, let, text_version
from reelrank.operators.joins import lookup_join
from reelrank.session import spooled

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 80


class PiiPattern(NamedTuple):
    """What a kind looks like, and the test that a match must pass."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."), lambda part: nvl(part.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(digits: Column) -> Column:
    def luhn(total: Column, place: Column) -> Column:
        digit = F.ascii(substring(digits, -place, 1)) - ord("0")
        return total + when(place % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(
            2 * digit - 9
        )

    checksum = aggregate(sequence(lit(1), length(digits)), lit(0), luhn)
    return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


# Possessive quantifiers and look-behinds keep every search linear and free of recursion on long runs.
PII_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": PiiPattern(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": PiiPattern(
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: let(_extract_digits(value), _is_card_number),
    ),
    "phone": PiiPattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    # Six or more characters with a digit, an underscore or an at sign. Only its context can make this a finding.
    DISCOVERED_KIND: PiiPattern(
        r"(?<![\p{L}\w@./+-])(?=[A-Za-z./+-]*+[0-9_@])[\w@]++(?:[./+-][\w@]++)*+",
        lambda value: length(value) >= 6,
    ),
}


def find_pii_spans(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """(doc_id, spans): each text's findings (kind, start, end) in code points, by start and then as in `FORMS`.

    Matches of one kind are leftmost and do not overlap, and one that fails its test is dropped without a retry.
    Different kinds may overlap, but a discovered identifier overlaps nothing. An empty or null text has no spans.
    A repeated row is evidence once, and each copy gets its spans. Texts are scanned and never shuffled.
    """
    corpus = select_keyed_texts(docs)
    spans = transform(
        "spans",
        lambda span: struct(
            [span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    found = corpus.drop("text").join(
        _detect_spans(corpus, settings), DOCUMENT_KEY, "left"
    )
    return found.select("doc_id", coalesce(spans, array()).alias("spans"))


def redact(docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """All rows and columns of `docs`, with each finding replaced by its kind, as in `[EMAIL]`.

    Overlapping findings become one, named after the first. A numeric column `n_chars` follows the new text. Rows
    without findings, null texts among them, stay exactly as they are.
    """
    named = docs.where(col("doc_id").isNotNull())
    whole = named.select(
        "doc_id", text_version(col("text")).alias("version"), struct("*").alias("row")
    )
    joined = whole.join(
        spooled(_detect_spans(select_keyed_texts(docs), settings)), DOCUMENT_KEY, "left"
    )

    def rewritten(text: Column) -> Column:
        row = col("row").withField("text", text)
        kind = dict(docs.dtypes).get("n_chars")
        return (
            row.withField("n_chars", length(text).cast(kind))
            if kind in ("int", "bigint")
            else row
        )

    row = let(let(col("row.text").cast("binary"), _mask_spans), rewritten)
    return joined.select(
        when(isnull("spans"), col("row")).otherwise(row).alias("row")
    ).select("row.*")


def learn_context_patterns(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """(wording, confidence): the contexts in which `find_spans` reports identifiers, for review."""
    corpus = select_keyed_texts(docs)
    return select_trusted_patterns(
        corpus, add_context_patterns(spooled(_extract_mentions(corpus))), settings
    ).drop("pattern")


def _detect_spans(corpus: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """(doc_id, version, spans) for the documents that have any. `reach` is the last byte that earlier spans cover."""
    mentions = spooled(_extract_mentions(corpus))
    sightings = add_context_patterns(mentions)
    trusted = select_trusted_patterns(corpus, sightings, settings).select("pattern")
    fields = ["start", "priority", "kind", "end", "first_byte", "end_byte"]
    discovered = lookup_join(
        sightings.where("NOT is_seed"), trusted, "pattern", "left_semi"
    )
    spans = mentions.where("is_seed").select(*DOCUMENT_KEY, *fields)
    spans = spans.union(discovered.select(spans.columns).distinct())
    earlier = (
        Window.partitionBy(DOCUMENT_KEY)
        .orderBy("start", "priority")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("reach", nvl(F.max("end_byte").over(earlier), lit(0)))
    return spans.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_list(struct(*fields, "reach"))).alias("spans")
    )


def _extract_mentions(corpus: DataFrame) -> DataFrame:
    """The valid matches with their places and surroundings: the seeds, and the candidates that overlap no seed."""
    matches = concat(*(_extract_matches(col("text"), kind) for kind in PII_PATTERNS))
    # Every form holds one of these characters.
    found = (
        corpus.where(col("text").rlike("[0-9@_]"))
        .select(*DOCUMENT_KEY, inline(matches))
        .distinct()
    )
    so_far = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    placed = found.repartition(*DOCUMENT_KEY).withColumns(
        {
            "end": F.sum(col("gap_chars") + col("n_chars")).over(so_far),
            "end_byte": F.sum(col("gap_bytes") + col("n_bytes"))
            .over(so_far)
            .cast("int"),
        }
    )
    valid = placed.where("valid").select(
        *DOCUMENT_KEY,
        *("kind", "instance", "before", "after", "end", "end_byte"),
        expr("end - n_chars AS start"),
        expr("end_byte - n_bytes AS first_byte"),
        array_position(lit(list(PII_PATTERNS)), col("kind")).alias("priority"),
        (col("kind") != DISCOVERED_KIND).alias("is_seed"),
    )
    document = Window.partitionBy(DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    seed_end = F.max(expr("if(is_seed, end, 0)")).over(
        document.orderBy("start", "priority")
    )
    seed_start = F.min(expr("if(is_seed, start, NULL)")).over(
        document.orderBy(desc("start"), "priority")
    )
    apart = (seed_end <= col("start")) & nvl(seed_start >= col("end"), lit(True))
    return valid.withColumn("apart", apart).where("is_seed OR apart").drop("apart")


def _extract_matches(text: Column, kind: str) -> Column:
    """Each match of a kind with the gap before it. Splitting by the same pattern gives the gaps, and so the places."""
    form = PII_PATTERNS[kind]

    def describe(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, number: struct(
                lit(kind).alias("kind"),
                number.alias("number"),
                form.is_valid(value).alias("valid"),
                xxhash64(lower(value)).alias("instance"),
                length(value).alias("n_chars"),
                octet_length(value).alias("n_bytes"),
                length(gaps[number]).alias("gap_chars"),
                octet_length(gaps[number]).alias("gap_bytes"),
                right(gaps[number], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[number + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, form.pattern)),
            lambda gaps: describe(values, gaps),
        )

    return let(regexp_extract_all(text, lit(form.pattern), 0), with_gaps)


def _mask_spans(raw: Column) -> Column:
    """Cuts are made in bytes, where finding a place does not depend on the length of the text."""

    def up_to(span: Column) -> Column:
        gap = substring(
            raw, span["reach"] + 1, span["first_byte"] - span["reach"]
        ).cast("string")
        return when(
            span["first_byte"] >= span["reach"],
            concat(gap, lit("["), upper(span["kind"]), lit("]")),
        )

    rest = substr(raw, array_max("spans.end_byte") + 1).cast("string")
    return concat(array_join(transform("spans", up_to), ""), rest)
