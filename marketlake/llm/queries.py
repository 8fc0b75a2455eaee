"""The corpus operators over whole tables, one function (spark, root) each.

``root`` holds ``documents``, ``embeddings``, ``conversations`` and ``pages`` as
``<name>.parquet``. Long results are summed up as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm import ball_tree, bpe, centroids, exact_dedup, html_text, language, mixing
from marketlake.llm import near_dedup, neighbours, periodic_runs, pii, secret_scan
from marketlake.llm.common import stored, table
from marketlake.llm.spans import written


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The position of every document in a mix of all sources at tempered weights."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "position", "epoch")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = table(spark, root, "documents")
    model = language.fit_languages(docs)
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"),
                        "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them."""
    coder = bpe.ByteBPE.from_file()
    docs = table(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.decode_ids(bpe.encode_texts(docs, coder), coder)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(_of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in kinds]


def _base(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.sha2(written(_of_kinds(spans, *kinds)), 256).alias("base_sha256")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, and where they stand."""
    kinds = tuple(rule.kind for rule in secret_scan.BASE_RULES)
    found = secret_scan.find_secrets(table(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    return found.select("doc_id", *_counts(spans, kinds), _base(spans, kinds),
                        written(spans).alias("spans"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the copy that stays and the size of its group."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_dedup.near_duplicates(table(spark, root, "documents"), width=2, similarity=0.8)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with the words that reveal it."""
    found = pii.find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    spans, kinds = F.col("found"), pii.KINDS[:4]
    return found.select("doc_id", *_counts(spans, kinds), _base(spans, kinds),
                        written(spans).alias("spans"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_main_text(table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the vectors, with the inertia of each and of all."""
    found, centres = centroids.cluster_vectors(table(spark, root, "embeddings"))
    found = stored(found, "clusters")
    inertia = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
               .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # One row per cluster.
    of_cluster = F.broadcast(centres.select("cluster", digest.alias("centroid_sha256"))
                             .join(inertia, "cluster"))
    return found.join(of_cluster, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words per document: the longest, and digests of all and of the rest."""
    found = periodic_runs.collapse_runs(docs)
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda run: F.struct(
        run["length"], (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform(runs, lambda run: F.concat(
        F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"),
                    run["period"].cast("string")), F.lit("\n")))
    length, period = longest["length"], -longest["period"]
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-longest["start"]).alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def largest_vector_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector."""
    return ball_tree.largest_products(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
