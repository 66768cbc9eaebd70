import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm.compression_quality import CompressionClassifier, fit_platt
from meterlake.llm.frames import create_local_dataframe
from meterlake.llm.language_id import LanguageModel, fit_svm
from meterlake.llm.queries import language_predictions, quality_scores
from meterlake.sources.dataset import read_table
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, rows

# Synthetic languages. Languages in the same family differ by one syllable.
SYLLABLES = {
    "es": "la de co mi ta ción",
    "pt": "la de co mi ta ção",
    "it": "la de co mi ta zione",
    "da": "en sk og vi hv øj",
    "sv": "en sk og vi hv öj",
    "xx": "ки но ра зу ме ль",
}


def generate_language_text(language: str, seed: int) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(25))


def fraction_matching(df, condition: str) -> float:
    return df.selectExpr(f"avg(int({condition}))").first()[0]


def test_svm_finds_maximum_margin():
    points = np.array([[2, 0, 1], [5, 3, 1], [0, 0, 1], [-4, -1, 1]], np.float32)
    weights = fit_svm(points, np.array([1, 1, -1, -1]), cost=100)
    assert weights == pytest.approx([1, 0, -1], abs=0.03)


def test_distinguishes_languages_within_family(spark):
    languages = [*SYLLABLES, "es", "es", "es"] * 60
    docs = make_documents_df(
        spark,
        [
            (i, generate_language_text(lang, i), lang)
            for i, lang in enumerate(languages)
        ],
    )
    model = LanguageModel.train(docs.where("doc_id < 360"), sample_size=30)
    assert model.families == [["da", "sv"], ["es", "it", "pt"], ["xx"]]
    assert [len(classifiers) for classifiers in model.tournaments] == [3, 1, 3, 0]
    assert (
        fraction_matching(
            model.predict(docs.where("doc_id >= 360")), "lang = lang_pred"
        )
        > 0.97
    )

    edge_cases = [
        None,
        "",
        "12 + 3 😀",
        "日本語",
        (generate_language_text("sv", 1) + " ") * 8000,
    ]
    predictions = sorted(
        rows(model.predict(make_documents_df(spark, list(enumerate(edge_cases)))))
    )
    assert [prediction[-2:] for prediction in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3][-2] in SYLLABLES and predictions[4][-2] == "sv"


@pytest.mark.parametrize(
    "language, answer", [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_prediction_is_constant_with_at_most_one_language(spark, language, answer):
    docs = make_documents_df(spark, [(1, "words", language)])
    assert rows(
        LanguageModel.train(docs).predict(docs).select("lang_pred", "score")
    ) == [answer]


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels_df = read_table(spark, medium_data, "documents").select("doc_id", "lang")
    held_out_df = (
        language_predictions(spark, medium_data)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        fraction_matching(held_out_df, "lang = lang_pred AND score BETWEEN 0 AND 1")
        > 0.98
    )


def test_held_out_quality_scores_are_accurate_and_calibrated(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    scored_pdf = (
        quality_scores(spark, medium_data)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    assert (scored_pdf.predicted == scored_pdf.quality).groupby(
        scored_pdf.quality
    ).mean().min() > 0.8
    assert (
        (scored_pdf.score - scored_pdf.quality) ** 2
    ).mean() < 0.4 * scored_pdf.quality.var()


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, small_data, given_docs, tmp_path
):
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    lang = F.when(id_hash % 3 == 1, "zz").otherwise(F.col("lang"))
    quality = F.when(id_hash % 4 == 2, 1 - F.col("quality")).otherwise(F.col("quality"))
    docs = given_docs.withColumns({"lang": lang, "source": F.lit("other")})
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = read_table(spark, small_data, "labels").withColumn("quality", quality)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    for query, num_folds, held_out_fold in [
        (language_predictions, 3, 1),
        (quality_scores, 4, 2),
    ]:
        results = (
            sorted(rows(query(spark, data_dir)))
            for data_dir in (small_data, str(tmp_path))
        )
        for before, after in zip(*results, strict=True):
            assert after == pytest.approx(before, abs=1e-5)
            assert before[1] == (
                zlib.crc32(b"%d" % before[0]) % num_folds == held_out_fold
            )


def test_calibration_corrects_for_balanced_sampling():
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1], 20_000)
    coefficients = fit_platt(
        rng.normal(2 * labels - 1), labels, {0: 10**6, 1: 9 * 10**6}
    )
    assert coefficients == pytest.approx((2, np.log(9)), abs=0.1)


def test_score_is_one_half_without_valid_labels(spark, odd_docs):
    invalid_labels = [(None, 1), (4, None), (5, 0), (5, 1), (6, 7), (999, 1)]
    labels_df = create_local_dataframe(
        spark, invalid_labels, "doc_id long, quality int"
    )
    scored_df = CompressionClassifier.train(odd_docs, labels_df).score(odd_docs)
    assert_same_rows(scored_df.select("score").distinct(), [(0.5,)])


def test_single_class_model_returns_smoothed_prior(spark, odd_docs):
    docs = make_documents_df(spark, [(i, generate_text(i, 50)) for i in range(8)])
    model = CompressionClassifier.train(
        docs, docs.select("doc_id", F.lit(1).alias("quality"))
    )
    assert_same_rows(
        model.score(odd_docs).select("score", "predicted").distinct(), [(0.9, 1)]
    )
