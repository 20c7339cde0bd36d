"""Document rates that give a corpus target shares of domains.

A classifier trained on labelled documents gives every document a probability for each domain, so a document
belongs to several domains in part. Projected-gradient least squares then fits a nonnegative rate for each
document, so that the expected tokens of each domain match their targets. Each step needs one sum per domain over
the corpus; the rates follow from the sums by column expressions, so nothing but those sums reaches the driver.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import kept_result, read_corpus

#: The shares of tokens asked for: good text, junk and toxic text.
TARGET_SHARES = {"good": 0.92, "junk": 0.06, "toxic": 0.02}
#: Domains that nobody misses when there are fewer of them than their share.
UNWANTED = frozenset({"junk", "toxic"})
#: Labelled documents that the classifier learns from at most.
MAX_LABELLED = 20_000
FEATURES = 1 << 14
MAX_STEPS, CLOSE_ENOUGH = 60, 1e-4


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels; rows with a null label are left out."""
    domain = F.when(labels["toxic"] == 1, "toxic").when(labels["quality"] == 0, "junk").when(
        (labels["quality"] == 1) & (labels["toxic"] == 0), "good")
    return labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null")


def _with_features(docs: DataFrame) -> DataFrame:
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    counted = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="counts").transform(
        docs.withColumn("words", words))
    return Normalizer(inputCol="counts", outputCol="features").transform(counted).withColumn(
        "n_tokens", F.size("words").cast("long"))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """(doc_id, n_tokens, p) for every document, p holding one probability per domain.

    The classifier is fitted on at most MAX_LABELLED rows of ``labelled`` (doc_id, domain), chosen by a hash of
    doc_id. Without labelled documents every domain is equally probable.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    sample = labelled.where(F.col("domain").isin(domains)).dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)  # bounded, so it can go to every executor
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    known = kept_result(_with_features(texts.join(F.broadcast(sample), "doc_id")).select("features", number.alias("label")))
    if known.isEmpty():
        even = F.array(*[F.lit(1 / len(domains))] * len(domains))
        return kept_result(_with_features(texts).select("doc_id", "n_tokens", even.alias("p")))
    model = LogisticRegression(regParam=3e-4, maxIter=40, family="multinomial", aggregationDepth=2).fit(known)
    p = vector_to_array("probability")
    # domains above the largest label seen have no coefficient and no documents
    p = F.concat(p, F.array_repeat(F.lit(0.0), F.lit(len(domains)) - F.size(p)))
    return kept_result(model.transform(_with_features(texts)).select("doc_id", "n_tokens", p.alias("p")))


def target_tokens(present: list[float], weights: list[float], limited: list[bool]) -> list[float]:
    """The tokens wanted of each domain, from those present and the shares.

    The total is the largest for which no domain's tokens have to grow. A limited domain has no say in it: its share is
    an upper limit, and what it lacks is missing from the total instead of being taken from the other domains.
    """
    if not any(have > 0 and want > 0 and not limit for have, want, limit in zip(present, weights, limited)):
        limited = [False] * len(present)  # nothing to measure the limits by
    full = min((have / want for have, want, limit in zip(present, weights, limited) if want > 0 and have > 0 and not limit),
               default=0.0)
    total = full
    for _ in range(MAX_STEPS):  # each limit is a share of the total that it belongs to
        targets = [min(have, total * want) if limit else full * want for have, want, limit in zip(present, weights, limited)]
        if not any(limited) or total - sum(targets) <= CLOSE_ENOUGH**2 * total:
            break
        total = sum(targets)
    return targets


def fit_rates(members: DataFrame, shares: dict[str, float], at_most: Collection[str] = ()) -> DataFrame:
    """``members`` (n_tokens, p, ...) with the column ``rate``.

    The total is the largest for which no domain's expected tokens have to grow, so documents are thinned out
    rather than repeated. The shares of the domains in ``at_most`` are upper limits only; see target_tokens. Starting from a rate of one, each step moves against the gradient of the squared
    relative differences between expected and target tokens, and negative rates become zero.
    """
    domains = range(len(shares))
    weights = [share / sum(shares.values()) for share in shares.values()]
    p = [F.col("p")[k] for k in domains]

    def tokens(rate: Column) -> list[float]:
        sums = members.agg(*(F.coalesce(F.sum(F.col("n_tokens") * rate * x), F.lit(0.0)) for x in p)).first()
        return list(sums)

    rate: Column = F.lit(1.0)
    present = tokens(rate)
    targets = target_tokens(present, weights, [name in at_most for name in shares])
    for _ in range(MAX_STEPS):
        off = [(now - target) / have if have else 0.0 for now, target, have in zip(tokens(rate), targets, present)]
        if max(map(abs, off)) < CLOSE_ENOUGH:
            break
        rate = F.greatest(F.lit(0.0), rate - sum(x * F.lit(step) for x, step in zip(p, off)))
    return members.withColumn("rate", rate)


def mix_documents(docs: DataFrame, labelled: DataFrame, shares: dict[str, float],
                  at_most: Collection[str] = ()) -> DataFrame:
    """(doc_id, n_tokens, domain, p, rate, copies) for every row of ``docs`` (doc_id, text, ...).

    ``labelled`` has doc_id and domain, ``shares`` the wanted share of tokens by domain, which is only an
    upper limit for the domains in ``at_most``. p has the document's
    probability for each domain in the order of ``shares``, domain is the likeliest. copies is the rate rounded up or
    down by a hash of doc_id, so that it is right on average and the same in every run. Null and empty texts have no
    tokens but a rate like any other; repeated rows get the same values; other columns are ignored.
    """
    names = F.array(*map(F.lit, shares))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return fit_rates(domain_posteriors(docs, labelled, list(shares)), shares, at_most).select(
        "doc_id", "n_tokens", names[F.array_position("p", F.array_max("p")).cast("int") - 1].alias("domain"), "p", "rate",
        F.floor(F.col("rate") + drawn).alias("copies"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Mixing rates of the whole ``documents`` table, with domains from ``labels``."""
    return mix_documents(read_corpus(spark, folder, "documents"), label_domains(read_corpus(spark, folder, "labels")),
                         TARGET_SHARES)


def apply_mixture(docs: DataFrame, labelled: DataFrame, shares: dict[str, float],
                  at_most: Collection[str] = ()) -> DataFrame:
    """``docs`` without the documents that the mixture leaves out; rows without doc_id stay."""
    gone = mix_documents(docs, labelled, shares, at_most).where("copies = 0 and doc_id is not null").select(
        F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
