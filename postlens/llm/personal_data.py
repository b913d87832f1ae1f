"""Sanitising personal data by what terms disclose (Sánchez and Batet, 2016), in Spark expressions alone.

Masking an address is not enough if the surname beside it occurs nowhere else. Every identifier that the detectors find
is a protected *entity* c, whose information content is IC(c) = -log p(c). A term t anywhere in the same document gives
away PMI(c, t) = log p(c, t) / (p(c) p(t)) of that, with all chances counted over the documents of the whole corpus. A
term whose *disclosure* PMI / IC reaches the threshold is generalised wherever it occurs, or removed if even its general
form discloses too much.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import spans
from postlens.llm.arrays import let, index_range
from postlens.llm.documents import join_results, key, text
from postlens.llm.spans import Detector
from postlens.operators.lookups import lookup, apply_bloom_filter
from postlens.session import freeze

TERM_KIND = "term"

_IN_TERM = r"[\p{L}\p{M}\p{N}]"
_BETWEEN_TERMS = r"[^\p{L}\p{M}\p{N}]"
# Terms are located within chunks of about this length, so computing an offset never scans the whole text.
_CHUNK_DETECTOR = Detector("stretch", rf"(?s).{{1,512}}+{_IN_TERM}*+")
# Cap on the number of form counts broadcast to prune pairs before the shuffle. Does not affect results.
_MAX_COMMON_FORMS = 2**20


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(match: Column) -> Column:
    def to_luhn_value(digit: Column, position: Column) -> Column:
        return let(
            digit.cast("int") * (1 + position % 2),
            lambda value: F.when(value > 9, value - 9).otherwise(value),
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(match)), ""), to_luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(match)).between(13, 19) & (checksum % 10 == 0)


# Lookbehinds and possessive quantifiers avoid quadratic time and deep recursion on long runs without changing matches.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PII_DETECTORS = (
    Detector("email", _EMAIL_PATTERN, mark="@"),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        mark="+",
    ),
)


def initials(term: Column) -> Column:
    """Generalise a term to its first two characters followed by an asterisk."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class PiiPolicy:
    """The identifiers to protect and the disclosure limit for co-occurring terms."""

    detectors: Sequence[Detector] = PII_DETECTORS
    # With 30 or more documents, this flags a name that occurs twice with an address and once without it.
    max_disclosure: float = 0.85
    # Minimum number of distinct texts in which a term and an entity must co-occur. Most people appear in only one.
    min_texts: int = 1
    generalise: Callable[[Column], Column] = initials

    def forms(self, terms: Column) -> Column:
        """Return the distinct lowercased terms together with their generalised forms."""
        lowercased = F.transform(F.array_distinct(terms), lambda term: F.lower(term))
        return let(
            lowercased,
            lambda tokens: F.array_union(
                tokens, F.transform(tokens, lambda term: self.generalise(term))
            ),
        )


def _find_mentions(documents: DataFrame, policy: PiiPolicy) -> DataFrame:
    """Return one row per detected identifier, with its span and ``entity``, a hash of its normalised value."""
    with_row_ids = documents.select(
        key(), "text", F.monotonically_increasing_id().alias("row")
    )
    matches = with_row_ids.select(
        "key", "row", F.inline(spans.find_spans(text(), policy.detectors))
    )
    normalized = F.when(
        F.col("kind").isin("card", "phone"), _extract_digits(F.col("match"))
    ).otherwise(F.lower("match"))
    return matches.withColumn("entity", F.xxhash64("kind", normalized)).drop("match")


def _entities_by_text(mentions: DataFrame, n_documents: int) -> DataFrame:
    """Return ``(content, n_copies, entities)`` per distinct text, with each entity's document frequency ``n_entity``.

    Entities that occur in exactly the same texts have identical disclosure scores, so only one representative is kept.
    A long list of addresses therefore costs no more than a single address.
    """
    per_text = mentions.groupBy("entity", "key.content").agg(
        F.count_distinct("row").alias("n_copies")
    )
    entities = per_text.groupBy("entity").agg(
        F.sum("n_copies").alias("n_entity"), F.bit_xor("content").alias("texts")
    )
    informative = entities.filter(F.col("n_entity") < n_documents)
    representatives = informative.groupBy("texts", "n_entity").agg(
        F.min("entity").alias("entity")
    )
    text_entities = lookup(
        per_text, representatives.drop("texts"), "entity", salt="content"
    )
    return text_entities.groupBy("content", "n_copies").agg(
        F.collect_list(F.struct("entity", "n_entity")).alias("entities")
    )


def _find_disclosing_forms(
    documents: DataFrame, mentions: DataFrame, policy: PiiPolicy
) -> DataFrame:
    """Return ``(form, disclosure)`` for terms and generalised forms that reach the threshold for any entity."""
    n_documents = documents.count()

    def compute_disclosure(joint_count_col: str) -> Column:
        return 1 - F.log(F.col("n_form") / F.col(joint_count_col)) / F.log(
            n_documents / F.col("n_entity")
        )

    form = F.explode(
        policy.forms(F.regexp_extract_all(text(), F.lit(f"{_IN_TERM}+"), 0))
    ).alias("form")
    form_counts = freeze(
        documents.select(form).groupBy("form").agg(F.count("*").alias("n_form"))
    )
    n_occurrences = form_counts.agg(F.sum("n_form")).first()[0] or 0
    common_forms = F.broadcast(
        form_counts.filter(F.col("n_form") > n_occurrences // _MAX_COMMON_FORMS)
    )

    entities = freeze(_entities_by_text(mentions, n_documents))
    texts = apply_bloom_filter(
        documents.select(key(), "text").select("key.content", "text"),
        entities,
        "content",
    )
    occurrences = (
        texts.dropDuplicates(["content"])
        .join(entities, "content")
        .select("n_copies", "entities", form)
    )
    cooccurrences = occurrences.join(common_forms, "form", "left").select(
        "form", "n_form", "n_copies", F.inline("entities")
    )
    # Prune pairs that would stay below the threshold even if the form occurred in every document with the entity.
    candidates = cooccurrences.filter(
        F.col("n_form").isNull()
        | (compute_disclosure("n_entity") >= policy.max_disclosure)
    )
    pairs = candidates.groupBy("form", "entity", "n_entity").agg(
        F.sum("n_copies").alias("n_both"), F.count("*").alias("n_texts")
    )
    frequent_pairs = pairs.filter(F.col("n_texts") >= policy.min_texts).join(
        form_counts, "form"
    )
    scored = frequent_pairs.groupBy("form").agg(
        F.max(compute_disclosure("n_both")).alias("disclosure")
    )
    return scored.filter(F.col("disclosure") >= policy.max_disclosure)


def _build_replacements(disclosing_forms: DataFrame, policy: PiiPolicy) -> DataFrame:
    """Return ``(term, disclosure, replacement)``, using the generalised form if safe and an empty string otherwise."""
    terms = disclosing_forms.select(
        F.col("form").alias("term"),
        "disclosure",
        policy.generalise(F.col("form")).alias("form"),
    )
    joined = lookup(
        terms,
        disclosing_forms.select("form", F.lit("").alias("nothing")),
        "form",
        salt="term",
        how="left",
    )
    return joined.select(
        "term",
        "disclosure",
        F.coalesce("nothing", "form", F.lit("")).alias("replacement"),
    )


def _find_term_spans(documents: DataFrame, replacements: DataFrame) -> DataFrame:
    """Find every occurrence of a disclosing term across all documents."""
    chunks = documents.select(key(), "text").select(
        "key", F.inline(_CHUNK_DETECTOR.find(text()))
    )
    tokenized = chunks.withColumn(
        "terms", F.regexp_extract_all("match", F.lit(f"{_IN_TERM}+"), 0)
    )
    exploded = tokenized.withColumn("place", F.explode(index_range(F.size("terms"))))
    raw_term = F.get("terms", "place")
    prefix_parts = (
        F.slice(parts, 1, F.col("place") + 1)
        for parts in (F.col("terms"), F.split("match", f"{_IN_TERM}+"))
    )
    candidates = apply_bloom_filter(
        exploded.withColumn("term", F.lower(raw_term)), replacements, "term"
    )
    with_end_offsets = candidates.withColumn(
        "end", F.col("start") + F.length(F.concat_ws("", *prefix_parts))
    )
    term_spans = freeze(
        with_end_offsets.select(
            "key", "term", (F.col("end") - F.length(raw_term)).alias("start"), "end"
        )
    )
    return lookup(term_spans, replacements, "term", salt="key").withColumn(
        "kind", F.lit(TERM_KIND)
    )


def with_personal_data(
    documents: DataFrame, policy: PiiPolicy = PiiPolicy()
) -> DataFrame:
    """Add ``personal_data``, spans of ``(start, end, kind, disclosure, replacement)``, and the ``sanitised`` text.

    All identifiers are listed, even if they overlap. Disclosing terms outside them are listed with kind 'term'. An
    entity that occurs in every document has zero information content, so no term discloses it.

    Null and empty texts have no spans and are left unchanged, and texts are never truncated. Duplicate rows each count
    towards document frequencies, count once towards ``min_texts``, and get identical results. Existing columns with the
    output names are overwritten.
    """
    mentions = freeze(_find_mentions(documents, policy))
    replacements = freeze(
        _build_replacements(
            freeze(_find_disclosing_forms(documents, mentions, policy)), policy
        )
    )
    masked = mentions.withColumns(
        {"disclosure": F.lit(1.0), "replacement": F.format_string("[%s]", "kind")}
    )

    span_struct = F.struct("start", "end", "kind", "disclosure", "replacement").alias(
        "span"
    )
    all_spans = masked.select("key", span_struct).union(
        _find_term_spans(documents, replacements).select("key", span_struct)
    )
    per_document = all_spans.groupBy("key").agg(F.collect_set("span").alias("spans"))
    identifiers = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    terms = F.filter(
        spans.drop_nested_spans(F.col("spans")), lambda span: span["kind"] == TERM_KIND
    )
    results = per_document.select(
        "key", F.sort_array(F.concat(identifiers, terms)).alias("personal_data")
    )
    joined = join_results(documents, results).withColumn(
        "personal_data", F.coalesce("personal_data", F.array())
    )
    sanitised = spans.replace_spans(
        F.col("text"), F.col("personal_data"), lambda span: span["replacement"]
    )
    return joined.withColumn("sanitised", sanitised)
