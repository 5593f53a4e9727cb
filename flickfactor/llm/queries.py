"""Queries that run each corpus operator over its full input table in a directory of Parquet tables.

``documents`` has (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label),
``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text). Vocabulary files are read from
``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from flickfactor.llm import (
    chat,
    embedding_dedup,
    likelihood,
    line_crf,
    packing,
    quality_rules,
    segmentation,
    simhash,
    toxicity,
)
from flickfactor.llm.lattice import Vocabulary
from flickfactor.llm.token_ids import tokenize_into_pieces
from flickfactor.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from flickfactor.llm.word_counts import WordCounts
from flickfactor.operators.frames import create_small_dataframe
from flickfactor.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

URL_RULES = [
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
]
# Blocklist of tracking, adult, gambling and spam sites, applied when no URL rule matches.
BLOCKED_SITES = [
    {"host": f"{site}.example.{tld}"}
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
]


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at cosine similarity of at least 0.98."""
    return embedding_dedup.find_near_duplicates(
        read(spark, sf_dir, "embeddings"), within=["label"]
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of each document piece, packed into 2048-token training sequences."""
    return build_packing_layout(read(spark, sf_dir, "documents"), tokenizer_dir)


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group, linking pairs within Hamming distance 4."""
    groups_df = simhash.near_duplicates(read(spark, sf_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with the line CRF. A quarter of the labels are held out for evaluation."""
    scored_df = fit_line_quality_model(spark, sf_dir).score(
        read(spark, sf_dir, "documents")
    )
    return scored_df.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked using the host and path rules and the site blocklist."""
    rules_df = create_small_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts_df = apply_url_rules(
        read(spark, sf_dir, "pages"),
        rules_df,
        create_small_dataframe(spark, BLOCKED_SITES, "host string"),
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""WITH parsed AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
),
rules AS (SELECT unnest({URL_RULES}, recursive := true)),
sites AS (SELECT unnest({BLOCKED_SITES}, recursive := true))
SELECT page_id, parsed.host, parsed.path, rules.host || rules.path AS rule,
       coalesce(rules.verdict, if(sites.host IS NULL, 'allow', 'block')) AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
LEFT JOIN sites ON ends_with('.' || parsed.host, '.' || sites.host)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, rules.verdict DESC) = 1"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are held out for evaluation."""
    docs_df = read(spark, sf_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    scored_df = toxicity.fit(
        docs_df, read(spark, sf_dir, "labels").filter(~is_held_out)
    ).score(docs_df)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant reply spans, dropping any that are a prefix of a longer one."""
    return chat.format_conversations(read(spark, sf_dir, "conversations"))


# Only valid for conversations short enough to fit in one part.
FORMATTED_CONVERSATIONS_SQL = """WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said,
           said || '<|im_end|>' || chr(10) AS body, '<|im_start|>' || speaker || chr(10) || body AS rendered
    FROM conversations WHERE conv_id IS NOT NULL
),
prefixes AS (
    SELECT *, list([speaker, said]) OVER so_far AS prefix, (sum(length(rendered)) OVER so_far)::INT AS stop
    FROM turns WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, speaker, sha256(said))
),
wholes AS (
    SELECT conv_id, arg_max(prefix, stop) AS prefix, string_agg(rendered, '' ORDER BY stop) AS text,
           list({'start': stop - length(body)::INT, 'end': stop} ORDER BY stop) FILTER (speaker = 'assistant') AS spans
    FROM prefixes GROUP BY conv_id
),
continued AS (SELECT prefix FROM prefixes QUALIFY stop < max(stop) OVER (PARTITION BY conv_id))
SELECT min(conv_id) AS conv_id, 0 AS part, len(prefix)::INT AS n_turns, count(*) AS n_copies, text,
       coalesce(spans, []) AS trained_spans
FROM wholes ANTI JOIN continued USING (prefix) GROUP BY prefix, text, spans"""


def sampled_segmentations(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document and flag whether each decodes to the input."""
    vocab = Vocabulary.load(_get_vocabulary_path(tokenizer_dir, SENTENCEPIECE_FILE))
    return segmentation.sample_segmentations(
        read(spark, sf_dir, "documents").select("doc_id", "text"), vocab
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and the n-gram model."""
    verdicts_df = fit_quality_rules_model(spark, sf_dir).judge(
        read(spark, sf_dir, "documents")
    )
    return verdicts_df.select(
        "doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "probability"
    )


def language_model_scores(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under subword and word count models, both trained on 6/7 of the corpus."""
    vocab = Vocabulary.load(_get_vocabulary_path(tokenizer_dir, SENTENCEPIECE_FILE))
    docs_df = read(spark, sf_dir, "documents").select(
        "doc_id", _in_fold(2, of=7).alias("held_out"), "text"
    )
    word_counts = WordCounts.of(docs_df.filter("NOT held_out"))
    model = likelihood.fit(word_counts, vocab)
    scored_df = word_counts.score(
        docs_df.withColumn("score", likelihood.log10_probability("text", model))
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def read(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``sf_dir``."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def fit_line_quality_model(spark: SparkSession, sf_dir: str) -> line_crf.LineCrf:
    """Fit the line CRF on the labelled documents in ``sf_dir``, excluding the held-out quarter."""
    return line_crf.fit(
        read(spark, sf_dir, "documents"),
        read(spark, sf_dir, "labels").filter(~_in_fold(2, of=4)),
    )


def fit_quality_rules_model(
    spark: SparkSession, sf_dir: str
) -> quality_rules.NgramModel:
    """Fit the n-gram model on the labelled documents in ``sf_dir``."""
    return quality_rules.fit(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )


def build_packing_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize and pack documents, with a token id checksum per piece. Set ``with_ids`` to include ``token_ids``."""
    tokenizer_path = _get_vocabulary_path(tokenizer_dir, BYTE_BPE_FILE)
    pieces_df = tokenize_into_pieces(
        docs_df.select("doc_id", "text"),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    pieces_df = pieces_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )
    return packing.pack_pieces(
        pieces_df if with_ids else pieces_df.drop("token_ids"), SEQUENCE_TOKENS
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _get_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
