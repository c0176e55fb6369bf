"""Extract recurring themes from anomaly report descriptions.

Reports are clustered by k-means on TF-IDF vectors, which down-weight common words. Feature hashing
avoids the need to cap the vocabulary, and every iteration scans all reports.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    struct,
)

from geoevents.functions.categories import ANOMALIES
from geoevents.functions.grid import CELL, cell_label, cell_of
from geoevents.functions.ratios import percentage
from geoevents.learning.words import words
from geoevents.operators.joins import join_lookup
from geoevents.operators.ordering import top_n_per_group
from geoevents.operators.scratch import materialize, materialize_with_metrics
from geoevents.plans.records import (
    categorise_records,
    with_coordinates,
    with_event_date,
)

NUM_THEMES = 8
NUM_HASH_FEATURES = 2**16

# A cell has too few reports for a theme distribution, so a region here is 25 by 25 cells, or 5 degrees square.
REGION_CELLS = 25

_ITERATIONS = 12
_NUM_TOP_TERMS = 8
_THEME_KEY = ["scope", "scope_name", "theme"]


def extract_report_themes(
    records: DataFrame, themes: int = NUM_THEMES, seed: int = 0
) -> DataFrame:
    """Compute theme shares among reports with a description, for the ``all``, ``region`` and ``decade`` scopes.

    Each report is assigned one theme, which is null if it contains only numbers, symbols and English stop words.
    ``terms`` are the theme's top terms within the row's scope, so region-specific terms appear even when they
    are too rare to form their own theme. ``lift`` is the theme's share of the scope divided by its overall share.
    """
    reports, non_empty_count = materialize_with_metrics(
        _tokenize_reports(records), count_if(size("words") > 0)
    )
    labelled = reports.filter("size(words) = 0").withColumn(
        "theme", lit(None).cast("int")
    )
    if non_empty_count:
        labelled = labelled.unionByName(
            _assign_themes(reports.filter("size(words) > 0"), themes, seed)
        )
    scopes = explode(
        expr("map('all', 'all', 'region', region, 'decade', decade)")
    ).alias("scope", "scope_name")
    scoped_reports = (
        materialize(labelled)
        .select(scopes, "theme", "words")
        .filter("scope_name is not null")
    )
    shares = _with_shares(
        scoped_reports.groupBy(*_THEME_KEY).agg(F.count("*").alias("report_count"))
    )
    return shares.join(_get_top_terms(scoped_reports), _THEME_KEY, "left").select(
        *_THEME_KEY, "terms", "report_count", "theme_pct", "lift"
    )


def _tokenize_reports(records: DataFrame) -> DataFrame:
    """Tokenize each non-empty anomaly description into ``words``, with ``region`` and ``decade`` where available."""
    reports = with_event_date(
        with_coordinates(
            categorise_records(records, ANOMALIES).filter("description != ''")
        )
    )
    region_origin = {
        column: col(column) - pmod(column, lit(REGION_CELLS)) for column in CELL
    }
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return (
        reports.withColumns(cell_of())
        .withColumns(region_origin)
        .select(
            cell_label().alias("region"),
            expr("year(event_date) div 10 || '0s' as decade"),
            F.filter(
                array_distinct(words(col("description"))),
                lambda word: ~word.isin(stop_words),
            ).alias("words"),
        )
    )


def _assign_themes(reports: DataFrame, themes: int, seed: int) -> DataFrame:
    hashed = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=NUM_HASH_FEATURES
    ).transform(reports)
    # Ignore terms that occur in only one report, since they add no similarity between reports.
    tfidf = (
        IDF(inputCol="hashed", outputCol="weighted", minDocFreq=2)
        .fit(hashed)
        .transform(hashed)
    )
    vectors = Normalizer(inputCol="weighted", outputCol="features").transform(tfidf)
    model = KMeans(
        k=themes, seed=seed, maxIter=_ITERATIONS, solver="row", predictionCol="theme"
    ).fit(vectors)
    return model.transform(vectors).select(*reports.columns, "theme")


def _get_top_terms(scoped_reports: DataFrame) -> DataFrame:
    """Return the top terms per scope and theme, ranked by frequency and distinctiveness."""
    term_counts = materialize(
        scoped_reports.select(*_THEME_KEY, explode("words").alias("word"))
        .groupBy(*_THEME_KEY, "word")
        .count()
    )
    corpus_counts = (
        term_counts.filter("scope = 'all'")
        .groupBy("word")
        .agg(F.sum("count").alias("everywhere"))
    )
    relevance = col("count") / col("everywhere") * (col("count") - 1)
    top_terms = top_n_per_group(
        join_lookup(term_counts, corpus_counts, ["word"]),
        _THEME_KEY,
        [relevance.desc(), "word"],
        _NUM_TOP_TERMS,
    )
    sorted_terms = sort_array(collect_list(struct("position", "word")))
    return top_terms.groupBy(*_THEME_KEY).agg(
        concat_ws(" ", sorted_terms["word"]).alias("terms")
    )


def _with_shares(counts: DataFrame) -> DataFrame:
    count = col("report_count")
    scope_total = F.sum(count).over(Window.partitionBy("scope", "scope_name"))
    overall_shares = counts.filter("scope = 'all'").select(
        col("theme").alias("same"), (count / scope_total).alias("overall")
    )
    return counts.join(broadcast(overall_shares), expr("theme <=> same")).withColumns(
        {
            "theme_pct": percentage(count, scope_total),
            "lift": count / scope_total / col("overall"),
        }
    )
