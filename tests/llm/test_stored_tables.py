"""Jobs over stored tables, by the values that they return."""

import numpy as np

from estatetrack.llm import hilbert_neighbours, personal_data


def test_personal_data_is_counted_by_kind(spark, workdir):
    # Made-up addresses and numbers.
    rows = [(1, "mail a@b.example and c@d.example, host 10.0.0.1, call +49 30 1234567"), (2, "card 4111 1111 1111 1111"), (3, None), (4, "a@b.example")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data.document_spans(spark, workdir).collect()}
    assert found == {1: (2, 1, 0, 1), 2: (0, 0, 1, 0), 3: (0, 0, 0, 0), 4: (1, 0, 0, 0)}


def test_small_tables_give_every_query_its_neighbours(spark, workdir):
    vectors = np.random.default_rng(3).normal(size=(300, 64))
    vectors[100:140] = vectors[0]  # one vector stored many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{workdir}/embeddings.parquet")
    found = hilbert_neighbours.embedding_neighbours(spark, workdir).toPandas()
    assert (found.groupby("query_id")["rank"].max() == 10).all() and len(found) == 30
