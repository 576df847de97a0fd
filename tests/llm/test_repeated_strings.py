import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from deskbook.llm import repeated_strings as R


def _expected(docs):
    """Every document's result, by counting all windows of 200 bytes."""
    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        cut = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                cut[i:i + 200] = b"\x01" * 200
        kept = bytes(b for b, c in zip(text, cut) if not c)
        spans = sum(c and not (i and cut[i - 1]) for i, c in enumerate(cut))
        rows.append((doc_id, len(text), sum(cut), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(rows, key=repr)


def _docs():
    pick = random.Random(11)

    def noise(n):
        return "".join(pick.choices("abcdefgh  éß中", k=n))

    shared = [noise(n) for n in (150, 210, 250, 400, 900)]
    docs = [(i, "".join(noise(pick.randrange(150)) + pick.choice(shared)[pick.randrange(9):] for _ in range(pick.randrange(5))))
            for i in range(120)]
    long = noise(3000)
    docs += [(200, long), (201, long[:1500] + "#" + long[1500:]), (202, long[40:]), (202, long[40:]), (202, noise(300))]
    # repeats inside one text, with a short period and next to each other
    docs += [(300, "xy" * 700), (301, "0123456789" * 20), (302, "0123456789" * 20 + "0"), (303, shared[1] * 2), (304, "q" * 199)]
    edge = noise(260)
    docs += [(305, edge[:201] + noise(50)), (306, edge[1:202] + noise(50)), (307, edge[:199]), (None, edge[:230]), (None, None), (308, "")]
    return docs


@pytest.mark.parametrize("batch_bytes,group_bytes", [(1 << 20, 4 << 20), (1 << 10, 1 << 11)])
def test_matches_a_count_of_all_windows(spark, monkeypatch, tmp_path, batch_bytes, group_bytes):
    # small batches cut long texts, small groups deal the stretches out
    monkeypatch.setattr(R, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(R, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(R, "MERGED_BYTES", group_bytes // 4)
    monkeypatch.setattr(R, "STEP_WINDOWS", batch_bytes // 32)
    docs = _docs()
    # extra columns named like those of the result
    spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, kept string, key int") \
        .repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = R.documents_without_repeated_strings(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(docs)


def test_no_documents(spark):
    assert R.without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_windows_of_random_stretches():
    pick = random.Random(2)
    base = bytes(pick.choices(b"ab", k=600))
    stretches = [base[a:a + pick.randrange(200, 400)] for a in (pick.randrange(300) for _ in range(8))] + [b"ab" * 150]
    stretches += [bytes(pick.choices(b"ab", k=300))]
    whole = b"".join(stretches)
    begins = np.cumsum([0, *map(len, stretches)])
    places = [i for a, b in zip(begins, begins[1:]) for i in range(a, b - 199)]
    seen = Counter(whole[i:i + 200] for i in places)
    assert R.common_windows(stretches).tolist() == [i for i in places if seen[whole[i:i + 200]] > 1]


def test_anchors_dont_depend_on_steps(monkeypatch):
    pick = random.Random(3)
    texts = R._Texts()
    for row, size in enumerate((200, 201, 700, 1500)):
        texts.add(row, 0, bytes(pick.choices(b"abc", k=size)))

    def by_window():
        windows, anchors = texts.anchors()
        return np.repeat(anchors, np.diff(windows, append=texts.size - 199)).tolist()

    whole = by_window()
    begins = np.cumsum([0, 200, 201, 700])
    assert [i for i, a in enumerate(whole) if a != R._NONE] == [
        i for a, b in zip(begins, texts.ends()) for i in range(a, b - 199)]
    for step in (1, 37, 200, 2401, 2402):
        monkeypatch.setattr(R, "STEP_WINDOWS", step)
        assert by_window() == whole


def test_windows_across_stretches_are_not_common():
    pick = random.Random(4)
    end, begin = (bytes(pick.choices(b"abcdefgh", k=150)) for _ in range(2))
    other = [bytes(pick.choices(b"abcdefgh", k=150)) for _ in range(4)]
    assert not len(R.common_windows([other[0] + end, begin + other[1], other[2] + end, begin + other[3]]))
