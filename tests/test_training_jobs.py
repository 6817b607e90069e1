"""The training jobs on a small invented corpus, from raw reviews to the saved model."""

import pytest
from pyspark.sql import functions as F

from revlens.plans import jobs
from revlens.sources import model_store, schemas
from revlens.sources.tables import read_table

GRID = (
    ("weak", "logistic_regression", {"C": 1e-6}, 1, 50),
    ("strong", "logistic_regression", {"C": 1.0}, 1, 50),
    ("bayes", "multinomial_nb", {"alpha": 1.0}, 2, 80),
)


@pytest.fixture(scope="module")
def reviews(spark):
    # Reviews made up for the test: the praise or complaint tells the label, the rest is noise.
    rows = [
        (f"R{i}", "P1", None, 5, ["fine", "poor"][i % 3 == 0], f"{'broken awful' if i % 3 == 0 else 'lovely great'} item {'abcdefg'[i % 7] * 3}", str(int(i % 3 != 0)))
        for i in range(90)
    ]
    rows += [("R0", "P1", None, 5, None, "no label here", None), ("R1", "P1", None, 5, "1", "2", "1")]
    return spark.createDataFrame(rows, schemas.PRODUCT_REVIEWS)


def test_grid_records_runs_and_saves_the_best(spark, reviews, tmp_path):
    done = jobs.train_model_grid(spark, reviews, str(tmp_path), GRID)
    runs = {r["run_name"]: r for r in spark.read.parquet(done["runs_path"]).collect()}
    assert set(runs) == {"weak", "strong", "bayes"}
    assert all((r["n_train"], r["n_test"], r["seed"]) == (72, 18, 42) for r in runs.values())
    assert runs["strong"]["accuracy"] == runs["bayes"]["roc_auc"] == 1.0
    assert runs["strong"]["params"]["C"] == "1.0" and runs["strong"]["vocab"] == 14
    best = max(runs.values(), key=lambda r: (r["roc_auc"], -r["run_order"]))
    assert done["best_run"] == best["run_name"]
    version = done["model_unit"].rsplit("/", 1)[1]
    terms, meta = model_store.load_model(spark, str(tmp_path / "model_store"), version)
    assert terms.count() == best["vocab"] == meta.first()["vocab_size"]
    # Runs over one vocabulary read the same stored vectors.
    assert len([d for d in tmp_path.iterdir() if d.name.startswith("terms-")]) == 2


def test_caches_are_released(spark, reviews, tmp_path):
    spark.catalog.clearCache()
    jobs.train_model_grid(spark, reviews, str(tmp_path), GRID)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_holdout_predicts_unseen_reviews(spark, reviews, tmp_path):
    rows = reviews.where("sentiment is not null").selectExpr("review_id", "lower(review_text) as clean_doc", "cast(sentiment as bigint) as sentiment")
    found = jobs.holdout_predictions(rows, str(tmp_path / "holdout")).where("review_id <> 'R1'").collect()
    assert 18 <= len(found) <= 19
    assert all(r["predicted"] == r["sentiment"] == int(r["positive_probability"] > 0.5) for r in found)
    with pytest.raises(ValueError, match="unknown model type"):
        jobs.holdout_predictions(rows, str(tmp_path / "none"), "forest")


def test_retraining_judges_both_models_on_the_same_rows(spark, tables, reviews, tmp_path):
    models = read_table(spark, tables, "deployed_models")
    found = jobs.retraining_run(spark, reviews, models, read_table(spark, tables, "model_terms"), str(tmp_path)).collect()
    candidate, production = sorted(found, key=lambda r: r["role"])
    assert (candidate["role"], production["role"]) == ("candidate", "production")
    assert production["model_name"] == models.where(F.col("stage") == "production").first()["model_version"]
    assert candidate["n_test"] == production["n_test"] == 18 and candidate["n_positive"] == production["n_positive"] == 12
    assert candidate["accuracy"] == 1.0 and 0 <= production["roc_auc"] <= 1
    assert (tmp_path / "validation" / "findings" / "_SUCCESS").exists()
