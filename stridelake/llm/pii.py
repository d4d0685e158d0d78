"""Redact personally identifiable information (PII) and the terms that could disclose it.

Regexes detect protected entities such as addresses and card numbers. Masking those is not enough:
a term that occurs almost exclusively with one entity can still re-identify it.
Following Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016), each term's disclosure risk is estimated from the corpus:

    disclosure = PMI(entity; term) / IC(entity) = log(P(entity | term) / P(entity)) / -log P(entity)

This is the fraction of the entity's information content that the term reveals, and is 1 if the term
only occurs with the entity. Probabilities are relative document frequencies. Only built-in Spark
functions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm import spans
from stridelake.llm.spans import TextSlicer, Expression, bind
from stridelake.llm.texts import text_or_empty
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows

TERM = r"[\p{L}\p{N}\p{M}]+"

# For texts with more entities than this, the entity-term join is salted across several tasks.
ENTITIES_PER_TILE = 64

# Span kinds for disclosing terms.
GENERALISED, REMOVED = "generalised", "removed"


class EntityPattern(NamedTuple):
    """A detection rule for one kind of protected entity.

    `hint` is a regex that prefilters texts, and `accept` validates each match. `identity`
    normalises mentions, so that those with the same normalised value count as one entity.
    """

    kind: str
    pattern: str
    hint: str = ""
    accept: Expression | None = None
    identity: Expression = F.lower


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(_digits(match)), ""), luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.when(
        F.length(_digits(match)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
PII_PATTERNS = (
    EntityPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    EntityPattern(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ipv4_address
    ),
    EntityPattern("card", r"[0-9](?:[ -]?[0-9])++", "", _is_card, _digits),
    EntityPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", "", _is_phone, _digits),
)


def first_letters(term: Column) -> Column:
    """Generalise a term to its first two characters plus `*`, or null if it is too short."""
    return F.when(F.length(term) > 2, F.concat(F.substring(term, 1, 2), F.lit("*")))


def entity_spans(
    text: Column, patterns: Sequence[EntityPattern] = PII_PATTERNS
) -> Column:
    """Return the spans of all mentions in a non-null text, sorted by start, then pattern order."""

    def find_mentions(entity_pattern: EntityPattern) -> Column:
        matches = spans.find(
            text, entity_pattern.kind, entity_pattern.pattern, entity_pattern.accept
        )
        if not entity_pattern.hint:
            return matches
        return F.when(text.rlike(entity_pattern.hint), matches).otherwise(
            spans.empty_spans()
        )

    return spans.sort_spans(
        F.concat(*map(find_mentions, patterns)), [pattern.kind for pattern in patterns]
    )


def sanitise(
    docs: DataFrame,
    patterns: Sequence[EntityPattern] = PII_PATTERNS,
    max_disclosure: float = 0.9,
    min_texts: int = 1,
    generalise: Expression = first_letters,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Redact PII and return each row's `doc_id`, sorted `spans` and `sanitised_text`.

    Each entity mention is replaced with its kind in brackets. A term is disclosing if it co-occurs
    with an entity anywhere in at least `min_texts` distinct texts and its disclosure score exceeds
    `max_disclosure`. In those texts, every occurrence is replaced with `generalise(term)`, or
    removed if the generalisation is null or also disclosing. Texts without entities are never
    modified or shuffled. Most people appear in only one text, so raising `min_texts` preserves
    rare, harmless words at the cost of leaving those people's names unredacted.

    Null and empty texts are returned unchanged with no spans, and long texts are scanned in full.
    Overlapping spans are reported separately but merged for replacement. All rows are preserved and
    count towards the probabilities, but duplicate texts count once towards `min_texts`. Ids may be
    null or duplicated. Empty input gives empty output. Other columns are ignored.
    """
    # Use explode to evaluate the spans once; a plain column would be inlined into each filter.
    annotated_docs = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
        entity_spans(text_or_empty(text_column), patterns).alias("spans"),
    ).withColumn("spans", F.explode(F.array("spans")))
    digest = F.unhex(F.sha2("text", 256))
    pii_docs = checkpoint_rows(
        annotated_docs.filter("size(spans) > 0").withColumn("digest", digest)
    )
    distinct_texts = pii_docs.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
        F.first("spans").alias("spans"),
    )
    text_features = checkpoint_rows(
        _extract_entities_and_forms(distinct_texts, patterns, generalise)
    )
    corpus = docs.select(text_or_empty(text_column).alias("text"))
    entity_stats = checkpoint_rows(
        _compute_entity_stats(text_features, corpus.count(), max_disclosure)
    )
    pairs = _build_entity_form_pairs(text_features, entity_stats, corpus, generalise)
    disclosing_pairs = checkpoint_rows(
        _disclosures(pairs, min_texts).filter(F.col("disclosure") > max_disclosure)
    )
    edits = _term_edits(
        distinct_texts,
        checkpoint_rows(_find_replacements(pairs, disclosing_pairs, generalise)),
    )

    masks = F.transform(
        "spans", lambda span: span.withField("new", _entity_placeholder(span.kind))
    )
    kinds = [*(pattern.kind for pattern in patterns), GENERALISED, REMOVED]
    sorted_edits = spans.sort_spans(
        F.concat(masks, F.coalesce("edits", F.array())), kinds
    )
    redacted_docs = lookup_join(pii_docs, edits, ["digest"]).withColumn(
        "edits", sorted_edits
    )
    redacted_docs = redacted_docs.select(
        "doc_id",
        F.transform("edits", lambda edit: edit.dropFields("new")).alias("spans"),
        spans.replace(F.col("text"), F.col("edits"), lambda edit: edit.new).alias(
            "sanitised_text"
        ),
    )
    clean_docs = annotated_docs.filter("size(spans) = 0").withColumnRenamed(
        "text", "sanitised_text"
    )
    return redacted_docs.unionByName(clean_docs)


def _entity_placeholder(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def _mask_mentions() -> Column:
    """Replace entity mentions with spaces so that their parts are not extracted as terms."""
    return spans.replace(
        F.col("text"),
        F.col("spans"),
        lambda span: F.repeat(F.lit(" "), span.end - span.start),
    )


def _extract_term_forms(text: Column, generalise: Expression) -> Column:
    """Return a text's distinct forms: its lowercased terms and their generalisations."""
    return bind(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)),
        lambda terms: F.array_union(
            terms, F.array_compact(F.transform(terms, generalise))
        ),
    )


def _extract_entities_and_forms(
    texts: DataFrame, patterns: Sequence[EntityPattern], generalise: Expression
) -> DataFrame:
    """Extract each distinct text's unique `entities` and the `forms` outside their mentions."""

    def hash_entity(slice_text: TextSlicer, span: Column) -> Column:
        mention = slice_text(span.start, span.end)
        identities = (
            F.when(span.kind == pattern.kind, pattern.identity(mention))
            for pattern in patterns
        )
        return F.md5(F.concat_ws(":", span.kind, *identities))

    def extract_entities(slice_text: TextSlicer) -> Column:
        return F.array_distinct(
            F.transform("spans", lambda span: hash_entity(slice_text, span))
        )

    return texts.select(
        "digest",
        "copies",
        spans.with_text_slicer(F.col("text"), extract_entities).alias("entities"),
        _extract_term_forms(_mask_mentions(), generalise).alias("forms"),
    )


def _compute_entity_stats(
    text_features: DataFrame, num_docs: int, max_disclosure: float
) -> DataFrame:
    """Return one row per text and `entity`, with its `prior` probability and frequency `ceiling`.

    A form whose document frequency is above the ceiling cannot exceed `max_disclosure`, even if it
    occurs in all of the entity's documents. Entities mentioned in exactly the same texts have equal
    disclosure scores, so they are merged into one, keyed by a 128-bit hash of those texts.
    """
    mentions = text_features.select(
        "digest", "copies", F.explode("entities").alias("identity")
    )
    hash_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "digest"))) for seed in range(2)
    )
    identity_stats = mentions.groupBy("identity").agg(
        F.concat_ws(":", *hash_parts).alias("entity"),
        (F.sum("copies") / max(num_docs, 1)).alias("prior"),
    )
    # Add a tolerance so that rounding errors do not drop a form exactly at the ceiling.
    ceiling = num_docs * F.pow("prior", F.lit(max_disclosure)) * (1 + 1e-9)
    return (
        lookup_join(mentions, identity_stats, ["identity"])
        .drop("identity")
        .distinct()
        .withColumn("ceiling", ceiling)
    )


def _build_entity_form_pairs(
    text_features: DataFrame,
    entity_stats: DataFrame,
    corpus: DataFrame,
    generalise: Expression,
) -> DataFrame:
    """Pair each `entity` with every `form` in the same text that is within its frequency ceiling.

    Forms too frequent for all of a text's entities are pruned first. The join is salted by `tile`.
    """
    doc_frequencies = (
        corpus.select(
            F.explode(_extract_term_forms(F.col("text"), generalise)).alias("form")
        )
        .groupBy("form")
        .agg(F.count("*").alias("with_form"))
        .join(
            text_features.select(F.explode("forms").alias("form")).distinct(),
            "form",
            "left_semi",
        )
    )
    text_stats = entity_stats.groupBy("digest").agg(
        F.max("ceiling").alias("highest"),
        F.ceil(F.count("*") / ENTITIES_PER_TILE).alias("tiles"),
    )
    forms = text_features.join(text_stats, "digest").select(
        "digest", "highest", "tiles", F.explode("forms").alias("form")
    )
    # Masking a mention inside a longer word can leave a fragment with no document frequency.
    forms_with_counts = lookup_join(
        forms, checkpoint_rows(doc_frequencies), ["form"]
    ).fillna({"with_form": 0})
    rare_forms = checkpoint_rows(
        forms_with_counts.filter("with_form <= highest").drop("highest")
    )

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # The join fans out, so set the partition count to stop AQE coalescing by input size.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            df.withColumn("tile", salt)
            .drop("tiles")
            .repartition(num_partitions, "digest", "tile")
        )

    salted_entities = repartition_with_salt(
        lookup_join(entity_stats, text_stats, ["digest"]),
        F.pmod(F.xxhash64("entity"), "tiles"),
    )
    replicated_forms = repartition_with_salt(
        rare_forms, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    return salted_entities.join(replicated_forms, ["digest", "tile"]).filter(
        "with_form <= ceiling"
    )


def _disclosures(pairs: DataFrame, min_texts: int) -> DataFrame:
    """Compute the disclosure score of each (`entity`, `form`) pair in `min_texts` or more texts."""
    cooccurrences = (
        pairs.groupBy("entity", "prior", "form", "with_form")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= min_texts)
    )
    prior = F.col("prior")
    posterior = F.col("with_both") / F.greatest("with_form", "with_both")
    disclosure = F.try_divide(F.log(posterior / prior), -F.log(prior))
    return cooccurrences.select("entity", "form", disclosure.alias("disclosure"))


def _find_replacements(
    pairs: DataFrame, disclosing_pairs: DataFrame, generalise: Expression
) -> DataFrame:
    """Find each text's disclosing `term`s, with a `general` form if it is safe for every entity."""
    terms = lookup_join(
        pairs, disclosing_pairs, ["entity", "form"], "left_semi"
    ).withColumns({"term": F.col("form"), "form": generalise(F.col("form"))})
    return (
        lookup_join(terms, disclosing_pairs, ["entity", "form"])
        .groupBy("digest", "term")
        .agg(F.when(F.count("disclosure") == 0, F.min("form")).alias("general"))
    )


def _term_edits(texts: DataFrame, replacements: DataFrame) -> DataFrame:
    """Return each text's edits: the span and `new` text for every occurrence of a disclosing term.

    Terms are matched to replacements within the text's partition, to avoid shuffling occurrences.
    """

    def make_entry(
        term: Column, span: Column | None = None, change: Column | None = None
    ) -> Column:
        fields = {"term": term, "span": span, "change": change}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def find_occurrences(text: Column) -> Column:
        terms = F.regexp_extract_all(text, F.lit(TERM), 0)
        term_spans = spans.find(text, REMOVED, TERM)
        return F.zip_with(
            terms, term_spans, lambda term, span: make_entry(F.lower(term), span)
        )

    kind = F.nvl2("general", F.lit(GENERALISED), F.lit(REMOVED))
    change = F.struct(
        kind.alias("kind"),
        F.coalesce("general", _entity_placeholder(kind)).alias("new"),
    )
    changes = F.collect_list(make_entry(F.col("term"), change=change)).alias("changes")
    edit = F.col("span").withField("kind", F.col("kind")).withField("new", F.col("new"))
    return (
        texts.join(replacements.groupBy("digest").agg(changes), "digest")
        .select(
            "digest",
            F.inline(F.concat(bind(_mask_mentions(), find_occurrences), "changes")),
        )
        .withColumn(
            "change", F.max("change").over(Window.partitionBy("digest", "term"))
        )
        .filter("span IS NOT NULL AND change IS NOT NULL")
        .select("digest", "span", "change.*")
        .groupBy("digest")
        .agg(F.collect_list(edit).alias("edits"))
    )
