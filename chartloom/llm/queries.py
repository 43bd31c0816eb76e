"""Predefined corpus queries. Each takes a SparkSession and a folder containing `documents` or `embeddings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from chartloom.functions.literals import literal, translate
from chartloom.llm import settings
from chartloom.llm.collocations import (
    find_frequent_phrases,
    score_collocations,
    get_top_collocations,
)
from chartloom.llm.exact_dedup import find_duplicates
from chartloom.llm.language import identify_languages, train_language_model
from chartloom.llm.mixing import mix_sources
from chartloom.llm.neighbours import build_index, search_index
from chartloom.llm.packing import pack_documents, with_checksums
from chartloom.llm.secret_scan import RULES, find_secrets
from chartloom.llm.sharding import assign_shards
from chartloom.llm.simhash import find_near_duplicates
from chartloom.llm.substring_dedup import remove_duplicate_passages
from chartloom.llm.text import normalize_white_space, text_or_empty
from chartloom.llm.token_counts import count_tokens
from chartloom.llm.tokenizer import load_tokenizer
from chartloom.llm.whitening import WhiteningModel, quantize_vectors
from chartloom.operators.frames import exprs
from chartloom.runtime.scratch import materialize
from chartloom.sources.database import Database


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Database(spark, folder)["documents"]


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those whose texts differ only in whitespace."""
    groups = find_duplicates(
        _read_documents(spark, folder),
        settings.normalized_text(),
        settings.longest_text_first(),
    )
    return groups.withColumnRenamed("content_sha256", "text_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = _read_documents(spark, folder)
    model = train_language_model(docs.where(~settings.is_held_out()))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", settings.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's usage and shards in a mix whose source weights cycle through 5, 2 and 1."""
    return mix_sources(_read_documents(spark, folder), settings.MIX_CONFIG).usage()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with its checksum."""
    tokenizer = load_tokenizer(settings.PACKING_TOKENIZER)
    docs = _read_documents(spark, folder)
    chunks = pack_documents(
        docs, tokenizer, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT_ID
    )
    return with_checksums(chunks).drop("ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        _read_documents(spark, folder),
        settings.SHINGLE_WORDS,
        settings.MAX_HAMMING_DISTANCE,
    )
    fingerprint_hex = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus all findings as kind:start:end.

    A strong (high-confidence) finding spans its whole match. If the match is longer than the secret value,
    the value's span is listed as well.
    """
    docs = _read_documents(spark, folder)
    rule_index = translate("kind", {rule.kind: i for i, rule in enumerate(RULES)})
    finding_sql = "struct(start, rule_no, kind, is_sure, concat_ws(':', kind, start, end) AS span)"
    match_and_value = """stack(2,
        kind, if(is_weak, NULL, match_start), true,
        if(is_weak, kind, kind || '_value'), if(is_weak OR start > match_start, start, NULL), false
    ) AS (kind, start, is_sure)"""
    spans = find_secrets(docs).selectExpr(
        "doc_id", "text_hash", f"{rule_index} rule_no", "end", match_and_value
    )
    by_text = spans.where("start IS NOT NULL").groupBy("doc_id", "text_hash")
    findings = by_text.agg(*exprs(f"sort_array(collect_list({finding_sql})) AS found"))
    doc_keys = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash")
    joined = doc_keys.join(
        findings,
        [doc_keys[key].eqNullSafe(findings[key]) for key in doc_keys.columns],
        "left",
    )
    return joined.select(
        doc_keys["doc_id"], *exprs("coalesce(found, array()) AS found")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, f -> f.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in RULES
            if not rule.is_weak
        ),
        "sha2(array_join(filter(found, f -> f.is_sure).span, ','), 256) AS base_sha256",
        "array_join(found.span, ',') AS spans",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = Database(spark, folder)["embeddings"]
    queries = vectors.where(f"vec_id % {settings.QUERY_STRIDE} = 0")
    return search_index(build_index(vectors), queries, settings.NUM_NEIGHBOURS)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        _read_documents(spark, folder), load_tokenizer(settings.COUNTING_TOKENIZER)
    )
    return counts.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {settings.CONTEXT_TOKENS} AS over_limit",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of near-equal byte size, with a checksum of its text."""
    return assign_shards(
        _read_documents(spark, folder).select("doc_id", "text"), settings.NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents' passages, and hash the remainder."""
    deduped = remove_duplicate_passages(
        _read_documents(spark, folder).select("doc_id", "text"),
        settings.PASSAGE_WINDOW_CONFIG,
    )
    n_kept_sql = (
        "octet_length(kept) - octet_length(replace(kept, ' ', '')) + int(kept <> '')"
    )
    return deduped.select(
        "doc_id",
        normalize_white_space(text_or_empty()).alias("kept"),
        expr(
            "aggregate(removed_spans, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
        ),
    ).selectExpr(
        "doc_id",
        f"n_removed + {n_kept_sql} AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top collocations with phrase count `a`, part counts `l` and `r`, and word total `n`."""
    scored = score_collocations(
        find_frequent_phrases(_read_documents(spark, folder), settings.PHRASE_MINING)
    )
    count_columns = ("count AS a", "left_count AS l", "right_count AS r", "words AS n")
    top_phrases = get_top_collocations(scored, settings.PHRASES_PER_LANGUAGE)
    return top_phrases.selectExpr("lang", "rank", "phrase", *count_columns, "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten each embedding using the top four principal components of the distinct embeddings.

    Components with zero variance yield null. Vectors of different lengths count as distinct, even if they
    differ only by trailing zeros.
    """
    points = quantize_vectors(
        Database(spark, folder)["embeddings"], settings.QUANTIZATION_STEPS
    )
    distinct_points = materialize(points.select("x").distinct(), "distinct-points")
    model = WhiteningModel.fit(distinct_points, settings.NUM_COMPONENTS)
    components = range(1, min(settings.NUM_COMPONENTS, len(model.sums)) + 1)
    explained_sql = (
        f"CAST(array({', '.join(map(literal, model.explained))}) AS array<double>)"
    )
    exploded = model.transform(points).withColumn(
        "component", explode(lit(list(components)).cast("array<int>"))
    )
    return exploded.selectExpr(
        "vec_id",
        "component",
        f"{model.n}L AS n",
        "deviation",
        "get(whitened, component - 1) AS whitened",
        f"coalesce(get({explained_sql}, component - 1), 0D) AS explained",
        f"{literal(model.identity_error(distinct_points))} AS identity_error",
    )
