"""License notices: exact places, damaged wordings and texts without any; all texts are made up."""

from __future__ import annotations

import random

import pytest

from seatrace.llm import licenses


def found_in(spark, *texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    return licenses.license_labels(licenses.find_notices(docs)).orderBy("doc_id").collect()


def test_exact_phrases_count_every_place(spark):
    rows = found_in(spark, "The MIT\nLicense; mit-license. CC-BY cc by mit licenses", "mit lICENSE", "Apache Licensé", None, "", "  .")
    assert [r.n_words for r in rows] == [11, 2, 2, 0, 0, 0]
    assert [r.n_base for r in rows] == [4, 1, 0, 0, 0, 0]
    assert [(r.first_word, r.last_word) for r in rows] == [(1, 7), (0, 0)] + [(None, None)] * 4
    assert [r.base_labels for r in rows] == ["cc-by,mit", "mit", "", "", "", ""]
    assert [r.score for r in rows] == [1.0, 1.0, 0.0, 0.0, 0.0, 0.0]


@pytest.mark.parametrize("notice", licenses.NOTICES)
def test_damaged_notices_are_found_up_to_the_limit(notice):
    pick = random.Random(notice)
    finder = licenses.NoticeFinder({}, {notice: "it"})
    for errors in range(finder.errors(notice) + 1):
        letters = list(notice)
        for at in pick.sample([i for i, c in enumerate(letters) if c != " "], errors):
            letters[at] = "q"
        _, found = finder.find("Some words before. " + "".join(letters) + ", and after " * 50)
        assert [(m["label"], m["first_word"], m["errors"]) for m in found] == [("it", 3, errors)]
        assert found[0]["words"] == len(notice.split())


def test_prose_about_other_things_has_no_notice(spark):
    texts = ["the general public was granted free entry under the bridge " * 400, "permission to land is hereby refused"]
    assert [(r.labels, r.score) for r in found_in(spark, *texts)] == [("", 0.0)] * 2


def test_one_text_with_many_notices(spark):
    (row,) = found_in(spark, "Released under the MIT License. " * 3000)
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (3000, 3, 14998, "mit")


def test_no_texts(spark):
    assert licenses.license_labels(licenses.find_notices(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
