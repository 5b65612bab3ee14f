import os

import numpy as np
import pytest

from revledger.llm import jobs
from revledger.llm.language import ByteTagger, detect_language, fit
from revledger.llm.quality import drop_low_quality, score_quality
from revledger.llm.quality import fit as fit_quality
from revledger.llm.tables import read_table
from tests.llm.rows import odd_texts, table


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_of_held_out_documents(spark, data_dir):
    got = jobs.document_quality(spark, data_dir)
    docs = read_table(spark, data_dir, "documents")
    assert got.count() == docs.count()
    held = got.where("held_out").join(read_table(spark, data_dir, "labels"), "doc_id").select("predicted", "quality", "score").toPandas()
    assert (held.predicted == held.quality).mean() > 0.95 and held.score.between(0, 1).all()


def test_quality_of_odd_texts(spark, data_dir):
    model = fit_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), sample=100)
    docs = table(spark, odd_texts())
    assert score_quality(docs, model).where("quality_score between 0 and 1").count() == len(odd_texts())
    assert drop_low_quality(docs, model).schema.names == docs.columns
    blank = score_quality(docs.where("doc_id < 4"), model).select("quality_score").distinct().collect()
    assert [r[0] for r in blank] == [pytest.approx(model.labels.mean())]
    empty = docs.limit(0)
    assert score_quality(empty, model).count() == 0
    assert fit_quality(empty, read_table(spark, data_dir, "labels")) is None
    assert drop_low_quality(docs, None).count() == len(odd_texts())


def test_gradients_equal_differences():
    draw = np.random.default_rng(1)
    model = ByteTagger(["a", "b", "c"], hidden=3)
    data, target, mask = draw.integers(0, 255, (4, 6)), draw.integers(0, 3, 4), np.ones((4, 6), bool)
    grads, _ = model.gradients(data, target, mask)
    for name, weight in model.weights.items():
        place = (data[1, 2], 1) if name.startswith("in") else (0,) * weight.ndim
        losses = []
        for shift in (0.01, -0.02):
            weight[place] += shift
            losses.append(model.gradients(data, target, mask)[1])
        weight[place] += 0.01
        assert grads[name][place] == pytest.approx((losses[0] - losses[1]) / 0.02, abs=2e-4)


def test_labelling_equals_the_trained_network():
    model = ByteTagger(["a", "b"], hidden=4)
    data = np.random.default_rng(2).integers(0, 255, (9, 11))
    slow = model._chances(model._run("f", data), model._run("b", data))
    assert np.allclose(model.label(data).transpose(0, 2, 1), slow, atol=1e-5)


def test_language_of_held_out_and_odd_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where("doc_id % 2 = 0"))
    held = detect_language(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id").toPandas()
    assert (held.lang_pred == held.lang).mean() > 0.95 and held.score.between(0, 1).all()
    odd = {(r.doc_id, r.lang_pred) for r in detect_language(table(spark, [*odd_texts(), (20, "12 34"), (21, "中"), (22, "½ ² ① Ⅷ")]), model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (20, "und"), (22, "und")} <= odd and (21, "und") not in odd
    assert fit(docs.limit(0)) is None
    assert detect_language(docs, None).where("lang_pred != 'und'").count() == 0
