"""Removing personal data, and the terms that would give it away. SQL functions only.

An address that is blanked out is still disclosed by a name that only ever appears beside it. After
Sánchez and Batet (2016), a term discloses an entity to the degree that their pointwise mutual
information reaches the entity's information content; both are estimated from the corpus itself.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    printf,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.llm.cooccurrence import (
    group_by_text_set,
    cluster_near_duplicates,
    count_shared_documents,
)
from labeltrail.llm.documents import (
    IDENTITY_KEYS,
    apply_text_edits,
    identity_columns,
    text_or_empty,
)
from labeltrail.llm.spans import (
    evaluate_once,
    find_spans,
    merge,
    replace_spans,
    running,
)
from labeltrail.operators.joins import lookup, split_by_bloom_filter
from labeltrail.sources.scratch import stage

BASE_KINDS = ("email", "ip", "card", "phone")
TERM = "term"
KINDS = (*BASE_KINDS, TERM)

# Guards and possessive repeats change no match. They keep long runs from taking quadratic time or a deep stack.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_ADDRESS_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_NUMBER_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_NUMBER_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
_EPSILON = 1e-9
REMOVED = "[REMOVED]"


def truncate(term: Column) -> Column:
    """A broader term: the first two digits of a number, such as a year or postcode, or the initial of a word."""
    return concat(
        left(term, when(F.ascii(term).between(ord("0"), ord("9")), 2).otherwise(1)),
        lit("*"),
    )


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term discloses an entity, and what becomes of it.

    The two co-occur where they share a document, however far apart. Chance meetings are
    ruled out by asking for ``min_contexts`` such documents with unlike texts, so copies and
    near copies of one text prove nothing. A term that carries ``max_disclosure`` of the entity's
    information is replaced by ``generalise(term)``, or removed if that discloses too. This is done in
    all documents, or without ``everywhere`` only in those that hold personal data.
    """

    min_contexts: int = 3
    max_disclosure: float = 0.9
    generalise: Callable[[Column], Column] = truncate
    everywhere: bool = True


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def weigh(digit: Column, place: Column) -> Column:
        return when(place % 2 == 1, lit(_LUHN_DOUBLED)[digit.cast("int")]).otherwise(
            digit.cast("int")
        )

    weights = transform(split(reverse(_extract_digits(value)), ""), weigh)
    passes_luhn = (
        aggregate(weights, lit(0), lambda total, weight: total + weight) % 10 == 0
    )
    return when(length(_extract_digits(value)).between(16, 19), passes_luhn).otherwise(
        False
    )


def find_personal_data(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, payment cards and international phone numbers."""
    return concat(
        when(text.contains("@"), find_spans(text, "email", EMAIL_PATTERN)).otherwise(
            array()
        ),
        find_spans(
            text,
            "ip",
            IP_ADDRESS_PATTERN,
            lambda value: value.rlike(
                rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
            ),
        ),
        find_spans(text, "card", CARD_NUMBER_PATTERN, _is_valid_card_number),
        find_spans(
            text,
            "phone",
            PHONE_NUMBER_PATTERN,
            lambda value: length(_extract_digits(value)).between(8, 15),
        ),
    )


def _distinct_raw_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(f"{_TERM_CHAR_PATTERN}+"), 0))


def _extract_terms(text: Column, policy: DisclosurePolicy) -> Column:
    """The distinct terms of a text and their generalisations, which are assessed like terms."""
    return evaluate_once(
        transform(_distinct_raw_terms(text), lambda term: lower(term)),
        lambda terms: array_union(
            terms, transform(terms, lambda term: policy.generalise(term))
        ),
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Each row's entities, and its text with those entities blanked."""

    def conceal(span: Column) -> Column:
        value = when(
            span["kind"].isin("card", "phone"), _extract_digits(span["value"])
        ).otherwise(lower(span["value"]))
        return span.withField("entity", xxhash64(span["kind"], value)).dropFields(
            "value"
        )

    def row(entities: Column) -> Column:
        blanked = replace_spans(
            text_or_empty(),
            merge(entities),
            lambda span: repeat(lit(" "), span["end"] - span["start"]),
        )
        return struct(*alias_columns(entities=entities, blanked=blanked))

    entities = transform(find_personal_data(text_or_empty()), conceal)
    scanned = docs.select(*identity_columns(), inline(transform(array(entities), row)))
    return stage(scanned.withColumn("document", monotonically_increasing_id()))


def _get_texts_with_entities(scanned: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Each distinct text with an entity that enough texts have: those ``entities``, its ``copies`` and its context."""
    holders = scanned.filter(size("entities") > 0)
    mentions = stage(
        holders.select(
            "text_hash",
            "document",
            explode(array_distinct("entities.entity")).alias("entity"),
        )
        .groupBy("entity", "text_hash")
        .agg(*alias_columns(copies=count("*"), document=F.min("document")))
    )
    recurring = (
        mentions.groupBy("entity").count().filter(col("count") >= policy.min_contexts)
    )
    supported = lookup(mentions, recurring, ["entity"], "left_semi")
    chosen = stage(
        supported.groupBy("document", "copies").agg(
            collect_list("entity").alias("entities")
        )
    )
    texts = stage(
        lookup(
            split_by_bloom_filter(holders.drop("entities"), chosen, ["document"])[0],
            chosen,
            ["document"],
        )
    )
    words = regexp_extract_all(lower("blanked"), lit(f"{_TERM_CHAR_PATTERN}+"), 0)
    return lookup(texts, cluster_near_duplicates(texts, words), ["text_hash"])


def _score_disclosures(scanned: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """The ``disclosure`` of entities by terms. All that reach the threshold are there, and others may be."""
    documents = scanned.count()
    holders = _get_texts_with_entities(scanned, policy)

    def disclosure(with_entity: Column, with_both: Column) -> Column:
        # One imagined document without the entity keeps its information above zero.
        information = log((documents + 1) / with_entity)
        return (information + log(with_both / col("with_term"))) / information

    def could_disclose(with_entity: Column) -> Column:
        """Whether the threshold is reached if the two share all the documents that they can."""
        return (
            disclosure(with_entity, least(with_entity, "in_holders"))
            >= policy.max_disclosure - _EPSILON
        )

    def occurrences(values: Column, name: str) -> DataFrame:
        return holders.select(
            "text_hash", "context", "copies", explode(values).alias(name)
        )

    own_terms = _extract_terms(col("blanked"), policy)
    mentions = occurrences(col("entities"), "entity")
    uses = stage(occurrences(own_terms, "term"))
    entities = group_by_text_set(mentions, "entity", policy.min_contexts).toDF(
        "entity", "entity_group", "with_entity"
    )
    held = group_by_text_set(uses, "term", policy.min_contexts).toDF(
        "term", "term_group", "in_holders"
    )
    everywhere = (
        scanned.select(explode(own_terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    terms = stage(
        lookup(held, everywhere, ["term"]).filter(could_disclose(col("in_holders")))
    )
    rarest = terms.groupBy("term_group", "in_holders").agg(
        *alias_columns(term=F.min("term"), with_term=F.min("with_term"))
    )
    seats = lookup(mentions, entities, ["entity"]).drop("entity"), lookup(
        uses, rarest, ["term"]
    ).drop("term")
    pairs = count_shared_documents(
        *seats, could_disclose(col("with_entity")), policy.min_contexts
    )
    # Of equally frequent entities, a term discloses most the one that it meets most often.
    closest = pairs.groupBy("term_group", "with_entity").agg(
        F.max("documents").alias("with_both")
    )
    highest = disclosure(col("with_entity"), col("with_both")).alias("disclosure")
    return lookup(terms, closest, ["term_group"]).select("term", highest)


def _find_disclosing_terms(scanned: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Each term at or over the threshold, with its highest ``disclosure`` of any entity and its ``replacement``."""
    scored = _score_disclosures(scanned, policy)
    risky = stage(
        scored.filter(col("disclosure") >= policy.max_disclosure)
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    too_narrow = risky.select(*alias_columns(broader=col("term"), removal=lit(REMOVED)))
    broadened = lookup(
        risky.withColumn("broader", policy.generalise(col("term"))),
        too_narrow,
        ["broader"],
        "left",
    )
    return broadened.select(
        "term",
        "disclosure",
        coalesce("removal", "broader", lit(REMOVED)).alias("replacement"),
    )


def _find_term_spans(scanned: DataFrame, terms: DataFrame) -> DataFrame:
    """Every ``span`` of one of the ``terms``. Only documents that hold such a term are searched for places."""

    def entry(term: Column, span: Column, risk: Column) -> Column:
        return struct(*alias_columns(term=term, span=span, risk=risk))

    def of_held_terms(ordered: Column) -> Column:
        def rated(row: Column, head: Column) -> Column:
            return row.withField(
                "risk",
                when(row["term"] == ordered[head]["term"], ordered[head]["risk"]),
            )

        # A held term sorts just before its spans, so no span is compared with all of a document's terms.
        heads = running(
            transform(
                ordered, lambda row, at: when(row["span"].isNull(), at).otherwise(0)
            ),
            greatest,
        )
        return F.filter(
            zip_with(ordered, heads, rated),
            lambda row: row.span.isNotNull() & row.risk.isNotNull(),
        )

    spelt = scanned.select(
        "document", explode(_distinct_raw_terms(col("blanked"))).alias("term")
    )
    held = entry(col("term"), lit(None), struct("replacement", "disclosure"))
    hits = stage(
        lookup(
            split_by_bloom_filter(
                spelt.withColumn("term", lower("term")), terms, ["term"]
            )[0],
            terms,
            ["term"],
        )
        .groupBy("document")
        .agg(collect_set(held).alias("held"))
    )
    spans = transform(
        find_spans(col("blanked"), TERM, f"{_TERM_CHAR_PATTERN}+"),
        lambda span: entry(lower(span["value"]), span.dropFields("value"), lit(None)),
    )
    return (
        lookup(
            split_by_bloom_filter(scanned, hits, ["document"])[0], hits, ["document"]
        )
        .select(
            *IDENTITY_KEYS,
            inline(evaluate_once(sort_array(concat("held", spans)), of_held_terms)),
        )
        .select(*IDENTITY_KEYS, "span", "risk.*")
    )


def _build_findings(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    def finding(span: Column, replacement: Column, disclosure: Column) -> Column:
        place = {name: span[name] for name in ("start", "end", "kind")}
        return struct(
            *alias_columns(**place, replacement=replacement, disclosure=disclosure)
        )

    scanned = _scan(docs)
    searched = scanned if policy.everywhere else scanned.filter(size("entities") > 0)
    added = (
        _find_term_spans(searched, stage(_find_disclosing_terms(scanned, policy)))
        .groupBy(*IDENTITY_KEYS)
        .agg(
            collect_set(
                finding(col("span"), col("replacement"), col("disclosure"))
            ).alias("added")
        )
    )
    base = transform(
        "entities",
        lambda span: finding(span, printf(lit("[%s]"), upper(span["kind"])), lit(1.0)),
    )
    findings = sort_array(concat(base, coalesce("added", array())))
    return lookup(scanned.drop("blanked"), added, IDENTITY_KEYS, "left").select(
        *IDENTITY_KEYS, findings.alias("findings")
    )


def find_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Each row's ``findings``: spans of personal data and disclosing terms in order, with their replacements.

    Null and empty texts have none. Kinds of personal data may overlap each other, but never a term.
    Repeated rows get the same findings; each counts as a document, but together they are one text.
    A long text costs its length, plus the pairs of its entities and terms that differ in where else they occur.
    """
    return _build_findings(docs, policy).drop("text_hash")


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """All documents with their findings replaced. Texts without any stay as they are, null included."""
    findings = stage(
        _build_findings(docs, policy).filter(size("findings") > 0).distinct()
    )
    spans = merge(col("findings"))
    return apply_text_edits(
        docs,
        findings,
        lambda text: replace_spans(text, spans, lambda span: span["replacement"]),
    )
