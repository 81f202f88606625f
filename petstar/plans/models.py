"""Statistical analyses of the sales: anomaly scores, revenue forecasts, customer
segments and rating prediction.

All model fitting is expressed as Spark aggregations (closed-form least squares,
per-group moments) or as Spark ML estimators, which train on partitioned data;
nothing is collected to the driver but fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.money import exact_sum
from petstar.operators.lineage import materialize
from petstar.plans import analyses as A
from petstar.sources.tables import StarTables

def _moments(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    aggs = []
    for m in ("amount", "quantity", "price"):
        aggs += [F.avg(m).alias(f"{prefix}_{m}_mean"), F.stddev_pop(m).alias(f"{prefix}_{m}_sd")]
    return df.groupBy(*keys).agg(*aggs)


def sale_anomaly_scores(star: StarTables) -> DataFrame:
    """Per sale line: z-scores of amount, quantity and unit price among all lines of its
    product (``product_z_*``) and among those of the same store (``store_z_*``), and
    ``anomaly_score`` = the largest absolute one. A line that is alone in its store
    deviates from nothing there, so its product decides.

    Means and deviations are partial aggregates, so a product holding a tenth of
    all lines costs no more than any other; NaN and NULL values are skipped and
    score NULL. A zero deviation (up to rounding) gives z = 0.
    """
    def clean(c: str):
        return F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))

    sales = star.fact_sales.select(
        "sale_key",
        "source_file",
        "source_row_id",
        "product_key",
        "store_key",
        clean("sale_total_price_num").alias("amount"),
        F.col("sale_quantity_int").cast("double").alias("quantity"),
        clean("product_price_num").alias("price"),
    )
    by_group = _moments(sales, ["product_key", "store_key"], "store")
    by_product = _moments(sales, ["product_key"], "product")
    j = sales.join(by_group, ["product_key", "store_key"], "left").join(by_product, ["product_key"], "left")
    scores = []
    for group in ("product", "store"):
        for m in ("amount", "quantity", "price"):
            mean, sd = F.col(f"{group}_{m}_mean"), F.col(f"{group}_{m}_sd")
            # A deviation within rounding noise of the mean counts as none.
            spread = sd > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(mean))
            z = F.when(spread, (F.col(m) - mean) / sd).when(F.col(m).isNotNull(), F.lit(0.0))
            scores.append(z.alias(f"{group}_z_{m}"))
    scored = j.select("sale_key", "source_file", "source_row_id", "product_key", "store_key", *scores)
    largest = F.greatest(*[F.abs(c) for c in scored.columns if "_z_" in c])
    return scored.withColumn("anomaly_score", largest)


def store_month_history(star: StarTables) -> DataFrame:
    """Revenue per store and calendar month from its first to its last month of
    sales, months without sales as 0. ``idx`` = year * 12 + month - 1."""
    by_day = star.fact_sales.where(F.col("date_key").isNotNull()).groupBy("store_key", "date_key").agg(
        exact_sum("sale_total_price_num").alias("_rev")
    )
    d = star.dim_date.select(F.col("date_key").cast("int").alias("date_key"), "year", "month")
    per_month = (
        by_day.join(d, "date_key")
        .groupBy("store_key", (F.col("year") * 12 + F.col("month") - 1).alias("idx"))
        .agg(F.sum("_rev").cast("double").alias("revenue"))
    )
    grid = per_month.groupBy("store_key").agg(F.min("idx").alias("_lo"), F.max("idx").alias("_hi"))
    grid = grid.select("store_key", F.explode(F.sequence("_lo", "_hi")).alias("idx"))
    return grid.join(per_month, ["store_key", "idx"], "left").select(
        "store_key", "idx", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def monthly_revenue_forecast(star: StarTables, horizon: int = 3) -> DataFrame:
    """Per store, a least-squares linear trend of monthly revenue over its history,
    extended ``horizon`` months past its last month.

    The fit is closed-form from five sums per store (n, sum x, sum y, sum xy,
    sum x^2), so it is one aggregation however long the history. A store with one
    month forecasts that month's revenue; forecasts are not allowed below 0.
    """
    h = store_month_history(star)
    fit = h.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("idx").cast("double")).alias("sx"),
        F.sum("revenue").alias("sy"),
        F.sum(F.col("idx") * F.col("revenue")).alias("sxy"),
        F.sum(F.col("idx").cast("double") * F.col("idx")).alias("sxx"),
        F.max("idx").alias("last_idx"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = fit.select("store_key", "n", "last_idx", slope.alias("slope"), (F.col("sy") / F.col("n")).alias("mean_y"),
                        (F.col("sx") / F.col("n")).alias("mean_x"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    out = fitted.select("*", steps)
    target = F.col("last_idx") + F.col("horizon")
    value = F.col("mean_y") + F.col("slope") * (target - F.col("mean_x"))
    return out.select(
        "store_key",
        F.concat_ws("-", F.floor(target / 12).cast("string"), F.lpad(((target % 12) + 1).cast("string"), 2, "0")).alias(
            "forecast_month"
        ),
        F.col("horizon").cast("int"),
        F.greatest(value, F.lit(0.0)).alias("forecast_revenue"),
        F.col("slope").alias("monthly_trend"),
        F.col("n").cast("bigint").alias("history_months"),
    )


def customer_features(star: StarTables) -> DataFrame:
    """Recency, frequency and money per buying customer with its pet type (NULL as
    'unknown'). Customers without any dated sale count as the least recent."""
    rfm = A.customer_measures(star)
    least_recent = float(rfm.agg(F.max("recency_days")).first()[0] or 0)
    pets = star.dim_customer.select("customer_key", "pet_type")
    return rfm.join(pets, "customer_key", "left").select(
        "customer_key",
        F.coalesce(F.col("recency_days").cast("double"), F.lit(least_recent)).alias("recency"),
        F.col("frequency").cast("double").alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        F.coalesce("pet_type", F.lit("unknown")).alias("pet_type"),
    )


def customer_segments(star: StarTables, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments over standardised recency, frequency, money and pet type.

    Spark ML k-means (k-means|| initialisation) trains on the partitioned
    features; only the k centres live on the driver.
    """
    features = materialize(customer_features(star))  # every fitting step reads them
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="pet_type", outputCol="_pet_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCol="_pet_idx", outputCol="_pet_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=["recency", "frequency", "monetary"], outputCol="_num"),
            StandardScaler(inputCol="_num", outputCol="_num_std", withMean=True, withStd=True),
            VectorAssembler(inputCols=["_num_std", "_pet_vec"], outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_key", F.col("segment").cast("int"), "recency", "frequency", "monetary", "pet_type"
    )


def product_features(star: StarTables) -> DataFrame:
    """Catalog attributes and sales of every product, rating as label."""
    sales = star.fact_sales.groupBy("product_key").agg(
        F.count(F.lit(1)).cast("double").alias("sale_lines"),
        F.coalesce(F.sum("sale_quantity_int"), F.lit(0)).cast("double").alias("quantity_sold"),
    )
    p = star.dim_product
    def num(c: str):
        return F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))

    return p.join(sales, "product_key", "left").select(
        "product_key",
        num("product_rating_num").alias("rating"),
        F.coalesce(num("product_price_num"), F.lit(0.0)).alias("price"),
        F.coalesce(num("product_weight_num"), F.lit(0.0)).alias("weight"),
        F.coalesce(F.col("product_quantity_int").cast("double"), F.lit(0.0)).alias("stock"),
        F.coalesce(F.col("product_reviews_int").cast("double"), F.lit(0.0)).alias("reviews"),
        F.coalesce("sale_lines", F.lit(0.0)).alias("sale_lines"),
        F.coalesce("quantity_sold", F.lit(0.0)).alias("quantity_sold"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce("pet_category", F.lit("unknown")).alias("pet_category"),
    )


def product_rating_prediction(star: StarTables) -> DataFrame:
    """A regularised linear model fitted on rated products predicts every product's rating.

    Rated products are split by a hash of their key into training (80%) and held
    out (20%) rows; ``split`` says which, so accuracy can be measured on rows the
    model never saw. Predictions are clipped to the rating scale 0.1 - 5.0.
    """
    data = product_features(star).withColumn(
        "split",
        F.when(F.col("rating").isNull(), "unrated").when(
            (F.abs(F.xxhash64("product_key")) % 5) == 0, "held_out"
        ).otherwise("train"),
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="_cat", handleInvalid="keep", stringOrderType="alphabetAsc"),
            StringIndexer(inputCol="pet_category", outputCol="_pet", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["_cat", "_pet"], outputCols=["_cat_vec", "_pet_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["price", "weight", "stock", "reviews", "sale_lines", "quantity_sold", "_cat_vec", "_pet_vec"],
                outputCol="features",
            ),
            # Elastic-net penalty: attributes that carry no signal are shrunk away
            # instead of fitting noise.
            LinearRegression(labelCol="rating", featuresCol="features", regParam=0.1, elasticNetParam=0.5, standardization=True),
        ]
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    return model.transform(data).select(
        "product_key",
        "rating",
        F.least(F.greatest(F.col("prediction"), F.lit(0.1)), F.lit(5.0)).alias("predicted_rating"),
        "split",
    )
