"""The text operators against brute-force versions and exact round trips.

Texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

import corpus_pipeline
from cohortlens.llm import bpe, chat, language_id, near_duplicates, packing, privacy, quality, top_k, warc
from cohortlens.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "a b c d", "a b c d e", "a b c d e", "é" * 3000, "x " * 5000, "1 " * 4000 + "<|endoftext|>",
             "mail ana.b+c@mail.example.com_d@e.fr now", "ip 10.0.0.255 and 10.0.0.256 1.2.3.4.5", "card 4111 1111 1111 1111, 4111 1111 1111 1112",
             "call +34 (600) 123-456. or +1", "\n".join(["the same line"] * 30), "wörd\x0bnext\r\n\r\nline\n \nline\r", "\\l<end> \\\\ <text>"]
DOCS = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    read = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text", "lang")
    added = spark.createDataFrame([(10_000_000 + i, t, None) for i, t in enumerate(ODD_TEXTS)], DOCS)
    return read.unionByName(added).repartition(4).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def written(spark, docs):
    folder = new_work_dir(spark, "texts")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_quality_counts(spark, written, texts):
    for r in quality.quality_report(spark, written).collect():
        text = texts[r["doc_id"]]
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_positions(spark, written, texts):
    def digits(x):
        return re.sub("[^0-9]", "", x)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and _luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    for r in privacy.personal_data(spark, written).collect():
        found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, texts[r["doc_id"]]) if ok(m[0])] for k, (p, ok) in rules.items()}
        base = ",".join(x for k in rules for x in found[k])
        assert [r[f"n_{k}"] for k in rules] == [len(found[k]) for k in rules]
        assert r["spans"].startswith(base)
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()


def test_revealing_terms_go_and_other_text_stays(spark):
    rows = [(i, f"Line {i} of text, ask Quillfeather {'at' * (i % 3 + 1)} q@mail.example today") for i in range(3)]
    rows += [(i, f"ordinary words number {i}") for i in range(3, 60)] + [(60, None)]
    got = {r["doc_id"]: r["text"] for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == f" {i} of ,   {'at' * (i % 3 + 1)} <email> " for i in range(3))
    assert all(got[i] == t for i, t in rows[3:])


def test_lower_case_words_far_from_the_entity_go(spark):
    """A made-up nickname in lower case, long before the address."""
    rows = [(i, f"ask glimmerquill about number {i}. " + "plain words " * 9 + "q@mail.example") for i in range(4)]
    rows += [(i, f"ask about plain words, number {i}") for i in range(4, 90)]
    got = [r["text"] for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == [t.replace("glimmerquill", "").replace("q@mail.example", "<email>") for _, t in rows]


def test_a_word_counts_wherever_it_stands_in_other_texts(spark):
    """Made-up texts: a common word that elsewhere stands between slashes and stars doesn't reveal the address."""
    rows = [(i, f"ask the helpdesk about number {i}: q@mail.example") for i in range(4)]
    rows += [(i, f"ask the team/helpdesk/*office* about number {i}") for i in range(4, 90)]
    got = [r["text"] for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == [t.replace("q@mail.example", "<email>") for _, t in rows]


def test_names_go_wherever_they_stand(spark):
    """The same footer under many texts, with a name that also stands after the address and elsewhere."""
    rows = [(i, f"Jane Quill wrote number {i}. " + "plain words " * 9 + "Questions? Write to Quill: q@mail.example (Jane Quill)") for i in range(4)]
    rows += [(i, f"ordinary words to write, number {i}") for i in range(4, 90)]
    got = [r["text"] for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert not any(x in text for text in got[:4] for x in ("Quill", "Jane", "q@mail")) and got[4:] == [t for _, t in rows[4:]]


def test_null_and_repeated_ids_are_cleaned_and_kept(spark):
    rows = [(None, "mail a@mail.example now"), (None, "mail a@mail.example now"), (7, "first b@mail.example text"), (7, "a clean text that has the same id and stays whole")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(r["text"] for r in privacy.sanitise(docs).collect())
    assert got == sorted(["mail <email> now"] * 2 + ["first <email> text", rows[3][1]])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs), "").collect()
    assert sorted(r["text"] for r in kept) == sorted({t for _, t in rows})


def test_bpe_matches_tiktoken(spark, written, texts):
    import tiktoken

    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    want = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encoded_documents(spark, written).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = want.encode_ordinary(texts[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def _sets(texts):
    out = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        out[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    return out


def _components(sets):
    by = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            by[x].add(i)
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in by[x] if j > i}:
            both = len(s & sets[j])
            if 100 * both >= 80 * (len(s) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                label[b] = a
    return {i: top(i) for i in sets}


def test_near_duplicates_match_all_pairs(spark, written, texts):
    sets = _sets(texts)
    want = _components(sets)
    for r in near_duplicates.near_duplicate_documents(spark, written).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), want[r["doc_id"]])


def test_chains_of_near_copies_stay_joined(spark):
    """Neighbours in a chain are similar, its ends are not, and no block's smallest id is similar to all."""
    words = [f"w{i}" for i in range(400)]
    texts = {(i * 7) % 40: " ".join(words[i * 5:i * 5 + 120]) for i in range(40)}
    want = _components(_sets(texts))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_components(rows).collect()} == want


def test_parities_never_rule_out_similar_sets():
    """Sets of very different sizes, some of them changed just as much as similarity allows."""
    rng = np.random.default_rng(3)
    sets = []
    for size in (1, 2, 9, 60, 900, 1020, 1030, 2040, 2100, 9000):
        base = np.unique(rng.integers(0, 2**63, size).astype("uint64"))
        sets += [base, base[: -(-len(base) * 4 // 5)], base[: len(base) // 2]]
        sets.append(np.unique(np.concatenate([base, rng.integers(0, 2**63, size // 4).astype("uint64")])))
    sets = [s for s in sets if len(s)]
    side = np.array([len(s) for s in sets]), [near_duplicates._parities(s) for s in sets]
    may = near_duplicates._may_be_similar(side, side)
    are = np.array([[near_duplicates.similar(a, b) for b in sets] for a in sets])
    assert are.sum() > len(sets) and not (are & ~may).any()
    unlike = [np.unique(rng.integers(0, 2**63, 9000).astype("uint64")) for _ in range(4)]
    side = np.array([len(s) for s in unlike]), [near_duplicates._parities(s) for s in unlike]
    assert (near_duplicates._may_be_similar(side, side) == np.eye(4, dtype=bool)).all()


def test_large_blocks_are_compared_in_bounded_groups(spark, monkeypatch):
    """A large group of near copies, and strangers that share a passage with it and are similar only among themselves."""
    words = [f"w{i}" for i in range(100)]
    texts = {i: " ".join([*words, f"copy{i}"]) for i in range(150)}
    texts |= {1000 + i: " ".join([*words[:60], *[f"own{i // 2}x{j}" for j in range(30)], f"end{i}"]) for i in range(200)}
    most, compared = [], near_duplicates._compared

    def counted(pairs, members, docs):
        most.append(members.groupBy("block", F.shiftright("place", 2)).count().agg(F.max("count")).first()[0])
        return compared(pairs, members, docs)

    monkeypatch.setattr(near_duplicates, "_compared", counted)
    monkeypatch.setattr(near_duplicates, "LEAF_BITS", 2)
    monkeypatch.setattr(near_duplicates, "NODE_BITS", 2)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "common_shingles", lambda docs: np.zeros(0, "uint64"))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_components(rows).collect()}
    assert got == _components(_sets(texts))
    assert len(most) == 2 and max(most) <= 4


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-60, 60, (300, 8)).astype(float)
    vectors[50:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [])]
    table = spark.createDataFrame(rows, "id long, vector array<double>").repartition(3)
    got = defaultdict(list)
    for r in top_k.top_k(table, table.where("id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["id"], r["score"]))
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        assert got[q] == [(i, scores[i]) for i in sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]]


def test_language_held_out_accuracy(spark, written, texts, docs):
    langs = {r["doc_id"]: r["lang"] for r in docs.collect()}
    rows = language_id.document_languages(spark, written).collect()
    assert len(rows) == len(texts)
    tested = [r for r in rows if r["held_out"] and langs[r["doc_id"]] and len(texts[r["doc_id"]]) > 100]
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in tested) > 0.9 * len(tested)
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[r["doc_id"]])) and 0 <= r["score"] <= 1 for r in rows)


def test_workers_hold_no_second_copy_of_a_batch_of_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en") for i in range(9)], "doc_id long, text string, lang string")
    model = language_id.LanguageModel([], [])
    tokenised = packing.token_pieces(docs, packing.tokenizer_path("byte_bpe_50k.json"))
    for df in (tokenised, language_id.predict(docs, model), language_id.keep_known_languages(docs, model)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        # Pandas turns a whole batch into Python strings beside the batch itself.
        assert "MapInPandas" not in plan and f", {PythonEvalType.SQL_SCALAR_PANDAS_UDF}" not in plan


def test_packing_places_every_token_once(spark, written, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_sequences(spark, written).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for n, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start, crc) == (n, at, zlib.crc32(ids[at:at + length].tobytes())) and (n == 0 or length == 2048)
            at += length
        assert at == len(ids)
    total = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
        total += end
    assert len(sequences) <= 1.05 * total / 2048 + 1 or min(n for s in sequences.values() for _, n in s) > 100


def test_warc_round_trip(spark):
    body = "<p>" + "text " * 100
    rows = [(3, "http://a.example/", body), (1, None, body), (2, "http://b.example/\r\nX: y", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é" * 9_000_000)]
    path = new_work_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {i: ("revisit", 1) if i == 3 else ("response", None) for i in range(1, 7)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert bytes(got[i]["payload"]) == (b"" if i == 3 else data)


def test_torn_members_are_joined():
    """A member that holds the magic number inside its compressed data, as stored blocks do."""
    pack = lambda x: (c := zlib.compressobj(0, zlib.DEFLATED, 31)).compress(x) + c.flush()
    body = b"a" * 20 + warc.MAGIC + b"b" * 20
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\nContent-Length: {len(body)}\r\n\r\n"
    data = pack(head.encode() + body + b"\r\n\r\n")
    pieces = [("f", 0, p) for p in (data * 2).split(warc.MAGIC)]
    assert [r[-1] for r in warc._join_pieces(iter(pieces))] == [body, body]


def test_no_record_is_lost_behind_a_torn_one():
    """Two members with the magic number inside, the first torn there by the end of a byte range."""
    pack = lambda x: (c := zlib.compressobj(0, zlib.DEFLATED, 31)).compress(x) + c.flush()
    data = b""
    for i in range(3):
        body = b"a" * 20 + warc.MAGIC * (i < 2) + b"b" * 20
        head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\nContent-Length: {len(body)}\r\n\r\n"
        data += pack(head.encode() + body + b"\r\n\r\n")
    pieces = [("f", min(i, 1), p) for i, p in enumerate(data.split(warc.MAGIC)[1:])]
    found = list(warc._join_pieces(iter(pieces)))
    torn, rest = [x[-1] for x in found if len(x) == 4], b""
    ids = [x[0] for x in found if len(x) == 7]
    for piece in torn:
        records, rest = warc._take_records(rest + piece)
        ids += [r[0] for r in records]
    assert len(torn) == 2 and sorted(ids) == [0, 1, 2] and not rest


def test_few_calibration_texts_reject_no_clean_text():
    limits = language_id.rejection_limits({"en": (160, 3.0, 0.1), "eo": (1, 3.1, 0.0)})
    assert limits["en"] == (3.0, 0.1) and limits["eo"][1] >= 0.1
    assert language_id.rejection_limits({"eo": (1, 3.1, 0.0)})["eo"][1] == np.inf


def test_chats_fold_and_read_back(spark):
    hard = "\\l <end>\\\\<text>\\"  # made up to look like control strings
    events = [(1, 1, 1, "start", "user", ""), (1, 1, 2, "delta", "user", hard), (1, 2, 3, "start", "assistant", ""), (1, 2, 4, "delta", "assistant", "no"),
              (1, 2, 5, "regenerate", "assistant", None), (1, 2, 6, "delta", "assistant", "ye"), (1, 2, 7, "delta", "assistant", "s" + hard), (2, 1, 1, "start", None, None),
              (1, 3, 8, "start", "assistant", ""), (1, 3, 9, "delta", "assistant", "x"), (1, 3, 10, "edit", "assistant", "edited")]
    rows = spark.createDataFrame(events[::-1], "conv_id long, message int, seq int, kind string, role string, text string")
    back = {r["conv_id"]: r for r in chat.read_back(chat.render(chat.fold_events(rows))).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [("user", hard), ("assistant", "yes" + hard), ("assistant", "edited")]
    assert back[1]["loss_texts"] == ["yes" + hard, "edited"]
    assert [tuple(t) for t in back[2]["turns"]] == [("", "")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert privacy.sanitise(none).count() == 0
    assert packing.pack(none).count() == 0
    assert quality.keep_good_documents(none).count() == 0
    assert language_id.predict(none, language_id.fit(none)).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    assert top_k.top_k(vectors, vectors).count() == 0


def test_common_footer_address_reveals_no_rare_word(spark):
    """Half of the texts end in one made-up address; only its owner's name, which always stands there, may go."""
    texts = [f"report {i} about glimmerfen{i // 2} and more plain words here" + (
        " Write to Ottokar Blanz ottokar@footer.example" if i % 4 < 2 else "") for i in range(300)]
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in clean.items():
        assert f"glimmerfen{i // 2} and more plain words here" in text
        assert "footer.example" not in text and "Ottokar" not in text and "Blanz" not in text
