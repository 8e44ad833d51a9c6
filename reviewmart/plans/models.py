"""Learned models: sentiment scoring, customer segments, recommendations, topics, forecasts.

All training runs on Spark ML (distributed); features are built with
built-in column functions, and only small model parameters (a few centers,
coefficients) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.business import is_cancellation, line_amount
from ..functions.text import positive_flag, words
from ..operators.keys import number_rows
from ..operators.lda import fit_topics, leading_words, mixtures
from ..operators.topics import topic_mixtures
from ..session import checkpoint

# ---------------------------------------------------------------- sentiment


def review_features(text: Column) -> Column:
    """The review's words (ASCII letter/digit runs, lower-cased); empty for NULL text."""
    return F.coalesce(words(text), F.array().cast("array<string>"))


def review_sentiment_classifier(raw_reviews: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Train on reviews whose id is not a multiple of ``holdout_modulus``; score the held-out ones.

    Labels are the staging positive flag; the model sees the text only, as
    binary word presence (hashed) fed to a logistic regression. With nothing to
    learn from every score is 0.5.
    """
    labeled = raw_reviews.select(
        F.col("cid").cast("bigint").alias("cid"),
        F.col("id_review").cast("bigint").alias("id_review"),
        review_features(F.col("review_str")).alias("words"),
        positive_flag(F.col("review_str")).cast("int").alias("label"),
    )
    held = F.col("id_review").isNotNull() & (F.col("id_review") % holdout_modulus == 0)
    train = labeled.filter(~held).withColumn("label_d", F.col("label").cast("double"))
    test = labeled.filter(held)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18, binary=True),
            LogisticRegression(featuresCol="tf", labelCol="label_d", maxIter=200, regParam=1e-4, elasticNetParam=0.0),
        ]
    )
    if train.isEmpty():
        scored, score = test, F.lit(0.5)
    else:
        scored, score = pipeline.fit(train).transform(test), vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        "cid",
        "id_review",
        "label",
        score.alias("score"),
        F.when(score >= 0.5, 1).otherwise(0).cast("int").alias("predicted"),
    )


# ---------------------------------------------------------------- segments

_FEATURES = ["f_recency", "f_frequency", "f_monetary"]


def _standardized_features(rfm: DataFrame) -> DataFrame:
    base = rfm.filter(F.col("recency_days").isNotNull() & F.col("monetary").isNotNull()).select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        (F.signum(F.col("monetary").cast("double")) * F.log1p(F.abs(F.col("monetary").cast("double")))).alias(
            "f_monetary"
        ),
    )
    stats = base.agg(*[F.avg(f).alias(f"m_{f}") for f in _FEATURES], *[F.stddev_pop(f).alias(f"s_{f}") for f in _FEATURES]).first()
    cols = []
    for f in _FEATURES:
        mean = stats[f"m_{f}"] or 0.0
        sd = stats[f"s_{f}"] or 0.0
        cols.append(((F.col(f) - F.lit(mean)) / F.lit(sd)).alias(f) if sd > 0 else F.lit(0.0).alias(f))
    return base.select("customer_id", *cols)


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest center per point (ties to the lower index) and the distance to it."""
    dists = [
        F.sqrt(sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(_FEATURES)))
        for c in centers
    ]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(centers)):
        best = F.when(dists[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return points.withColumn("segment", best.cast("int")).withColumn("distance", best_d)


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers on standardized log recency, frequency and spend with k-means.

    Spark's k-means|| gives the start; plain Lloyd rounds then run until the
    assignment is a fixed point (every center is its members' mean and every
    customer's own center is nearest), reseeding any empty segment with the
    point farthest from its center. Fewer than ``k`` distinct customers give
    as many segments as there are distinct ones.
    """
    points = checkpoint(_standardized_features(rfm))
    k = min(k, points.select(*_FEATURES).distinct().limit(k).count())
    if k < 2:
        return points.select("customer_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(list(centers[-1]))
    assigned = _assign(points, centers)
    while True:
        assigned = checkpoint(assigned)
        means = {r["segment"]: [r[f] for f in _FEATURES] for r in assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in _FEATURES]).collect()}
        new_centers = [means.get(j, centers[j]) for j in range(k)]
        empty = [j for j in range(k) if j not in means]
        if empty:
            far = assigned.orderBy(F.col("distance").desc(), F.col("customer_id").asc()).limit(len(empty)).collect()
            for j, row in zip(empty, far):
                new_centers[j] = [row[f] for f in _FEATURES]
        reassigned = _assign(points, new_centers)
        moved = (
            reassigned.select("customer_id", F.col("segment").alias("s_new"))
            .join(assigned.select("customer_id", "segment"), "customer_id")
            .filter(F.col("s_new") != F.col("segment"))
            .limit(1)
            .count()
        )
        centers = new_centers
        assigned = reassigned
        if moved == 0 and not empty:
            break
    return assigned.select("customer_id", "segment", "distance")


# ---------------------------------------------------------------- recommendations


def product_recommendations(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products each customer has not bought; a pair's strength is log(1 + units bought)."""
    lines = purchases.filter(
        ~is_cancellation()
        & F.col("customer_id").isNotNull()
        & F.col("stock_code").isNotNull()
        & (F.col("quantity") > 0)
    )
    units = F.log1p(F.sum("quantity").cast("double"))
    return recommend_new_products(lines.groupBy("customer_id", "stock_code").agg(units.alias("strength")), k)


def recommend_new_products(
    strengths: DataFrame, k: int, customers: DataFrame | None = None, rank: int = 16, seed: int = 11
) -> DataFrame:
    """(customer_id, rank, stock_code, score): ``k`` products new to each customer, from implicit-feedback ALS.

    ``strengths`` has one row for each (customer_id, stock_code) pair of the
    past; ``customers`` limits who gets recommendations. Customers and products
    get dense integer ids. To leave ``k`` products after removing known ones,
    customers are grouped by how many they know and each group asks for k plus
    that many (rounded up to a power of two), so the exclusion is exact.
    """
    pairs = checkpoint(strengths)
    if pairs.isEmpty():
        return pairs.sparkSession.createDataFrame([], "customer_id bigint, rank int, stock_code string, score double")
    items, n_items = number_rows(pairs.select("stock_code").distinct(), [F.col("stock_code")], "item")
    users, _ = number_rows(pairs.select("customer_id").distinct(), [F.col("customer_id")], "user")
    items = checkpoint(items.withColumn("item", F.col("item").cast("int")))
    users = checkpoint(users.withColumn("user", F.col("user").cast("int")))
    ratings = pairs.join(items, "stock_code").join(users, "customer_id").select("user", "item", "strength")
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="strength",
        implicitPrefs=True,
        rank=rank,
        maxIter=10,
        regParam=0.1,
        alpha=10.0,
        seed=seed,
        coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    known = ratings.groupBy("user").agg(F.count(F.lit(1)).alias("known"))
    if customers is not None:
        known = known.join(users.join(customers, "customer_id", "left_semi"), "user", "left_semi")
    need = F.least(F.lit(n_items), F.pow(F.lit(2), F.ceil(F.log2(F.col("known") + F.lit(k)))).cast("int"))
    buckets = checkpoint(known.withColumn("want", need))
    recs = None
    for want in sorted(r["want"] for r in buckets.select("want").distinct().collect()):
        subset = buckets.filter(F.col("want") == want).select("user")
        part = model.recommendForUserSubset(subset, int(want))
        recs = part if recs is None else recs.unionByName(part)
    if recs is None:
        return pairs.sparkSession.createDataFrame([], "customer_id bigint, rank int, stock_code string, score double")
    flat = recs.select("user", F.explode("recommendations").alias("r")).select(
        "user", F.col("r.item").alias("item"), F.col("r.rating").alias("score")
    )
    new = flat.join(ratings.select("user", "item"), ["user", "item"], "left_anti")
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc())
    top = new.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (
        top.join(users, "user")
        .join(items, "item")
        .select("customer_id", F.col("rank").cast("int"), "stock_code", F.col("score").cast("double"))
    )


# ---------------------------------------------------------------- topics


TOPIC_TERMS_SCHEMA = "topic int, terms array<string>, weights array<double>"


def _topic_words(raw_reviews: DataFrame) -> DataFrame:
    """Each review's ids, its words without stop words, and a hash of the row."""
    reviews = raw_reviews.select(
        F.col("cid").cast("bigint").alias("cid"),
        F.col("id_review").cast("bigint").alias("id_review"),
        review_features(F.col("review_str")).alias("words"),
        F.xxhash64("cid", "id_review", "review_str").alias("place"),
    )
    return StopWordsRemover(inputCol="words", outputCol="terms").transform(reviews).drop("words")


def review_topics(raw_reviews: DataFrame, k: int = 8, seed: int = 5) -> DataFrame:
    """Each review's mixture over ``k`` topics learned by LDA on its words (stop words removed)."""
    docs = _topic_words(raw_reviews)
    model = fit_topics(docs, "terms", "place", k, seed)
    docs = docs.select("cid", "id_review", "terms")
    # A review with no term left has no mixture: topic and weights are NULL.
    if model is None:
        return docs.select("cid", "id_review", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("array<double>").alias("topic_weights"))
    mixed = mixtures(docs, "terms", "topic_weights", model)
    top_topic = F.array_position(F.col("topic_weights"), F.array_max("topic_weights")) - 1
    return mixed.select("cid", "id_review", top_topic.cast("int").alias("topic"), "topic_weights")


def review_topic_terms(raw_reviews: DataFrame, k: int = 8, terms: int = 10, seed: int = 5) -> DataFrame:
    """The leading words of each topic of :func:`review_topics`."""
    model = fit_topics(_topic_words(raw_reviews), "terms", "place", k, seed)
    described = leading_words(model, terms) if model else []
    return raw_reviews.sparkSession.createDataFrame(described, TOPIC_TERMS_SCHEMA)


def review_topics_stable(critiques: DataFrame, k: int = 8) -> DataFrame:
    """Each critique's mixture of ``k`` topics, the same on every run but for the topics' numbering.

    Words in more than 40% of the critiques are left out; critiques without other words have a NULL mixture.
    """
    texts = critiques.select(F.col("id_critique").cast("bigint").alias("id_critique"), words("critique_str").alias("words"))
    return topic_mixtures(texts, "words", "mixture", k)


# ---------------------------------------------------------------- forecasts


def monthly_revenue_forecast(purchases: DataFrame, horizon: int = 3) -> DataFrame:
    """Net revenue forecast per country for the ``horizon`` months after the last month of all data.

    Each country's monthly net revenue gets a least-squares linear trend over
    month numbers, fitted from five sums per country (one aggregation); the
    forecast extends the trend past the data. A month without sales between a
    country's first one and the last month of all data counts as zero revenue.
    """
    monthly = (
        purchases.filter(F.col("invoice_date").isNotNull())
        .groupBy("country", F.trunc("invoice_date", "month").alias("month"))
        .agg(F.sum(line_amount()).cast("double").alias("net"))
        .filter(F.col("net").isNotNull())
    )
    monthly = checkpoint(monthly)
    last_month = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    # One row per country and calendar month, bounded by both.
    span = F.explode(F.sequence(F.col("first"), last_month, F.expr("interval 1 month"))).alias("month")
    months = monthly.groupBy("country").agg(F.min("month").alias("first")).select(F.col("country").alias("__country"), span)
    same = F.col("country").eqNullSafe(F.col("__country")) & (monthly["month"] == months["month"])
    filled = months.join(monthly, same, "left").select(F.col("__country").alias("country"), months["month"], F.coalesce("net", F.lit(0.0)).alias("net"))
    idx = (F.year("month") * 12 + F.month("month")).cast("double")
    fits = filled.withColumn("x", idx).groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("net").alias("sy"),
        F.sum(F.col("x") * F.col("net")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max("month").alias("last_month"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fits = fits.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    month = F.add_months(F.col("last_month"), F.col("step"))
    x = (F.year(month) * 12 + F.month(month)).cast("double")
    return ahead.select(
        "country",
        month.alias("month"),
        F.col("step").cast("int").alias("months_ahead"),
        (F.col("intercept") + F.col("slope") * x).alias("forecast_net_amount"),
        F.col("n").cast("int").alias("history_months"),
    )
