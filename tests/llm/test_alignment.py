"""Token alignment against loops over bytes, with the tokenizers' own decoders."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from erfwise.llm import alignment, tokenizers

#: Made-up texts: signs that one tokenizer cannot give back, special tokens as plain text, scripts without spaces.
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", " leading space", "trailing \n\n", "a", None, "",
         "under▁score", "<s>text</s> <|endoftext|> <0x41>", "naïve café 漢字 😀👍🏽", "a\tb\x00c\r\n", "x" * 3000,
         "tokenization of unbelievable counterexamples 12345678", "العربية हिन्दी ไทย"]


def _ends(parts: list[bytes]) -> list[int]:
    return [sum(map(len, parts[:i + 1])) for i in range(len(parts))]


def _spans(parts):
    ends = _ends(parts)
    return list(zip([0, *ends], ends))


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _tokens(files, text):
    """Ids and bytes of both tokenizers' tokens, or none."""
    level = Tokenizer.from_file(files[0])
    level.encode_special_tokens = True
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    sign = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - plain))}
    pieces = SentencePieceProcessor(model_file=files[1])
    a = level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    a_bytes = [bytes(sign[c] for c in level.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i in b for p in [pieces.id_to_piece(i)]]
    whole = text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
    return (a, b, a_bytes, b_bytes) if whole else ([], [], [], [])


def _groups(a, b, a_bytes, b_bytes):
    a_ends, b_ends = _ends(a_bytes), _ends(b_bytes)
    start, out = 0, []
    for end in sorted({*a_ends} & {*b_ends}):
        out.append(([i for i, e in zip(a, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
        start = end
    return out


def test_documents_equal_loops_over_bytes(spark, files, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "CHARACTERS_AT_ONCE", 60)
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", 20)
    texts = TEXTS + [" ".join(random.Random(i).choices("the of and token ization 42 über".split(), k=i)) for i in range(9)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id int, text string, n_a int, block string").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.document_alignment(spark, str(tmp_path)).collect()}

    links, facts, count = {}, {}, Counter()
    for i, text in enumerate(texts):
        tokens = _tokens(files, text or "")
        groups = _groups(*tokens)
        spans = [_spans(x) for x in tokens[2:]]
        links[i] = [(x, y) for x, (s, e) in zip(tokens[0], spans[0]) for y, (p, q) in zip(tokens[1], spans[1])
                    if max(s, p) < min(e, q)]
        count.update(set(links[i]))
        written = ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups)
        facts[i] = (len(tokens[0]), len(tokens[1]), len(groups), len(links[i]), sum(len(x) * len(y) for x, y in groups),
                    hashlib.sha256(written.encode()).hexdigest() if written else "")
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    assert found == {i: facts[i] + (sum(count[p] == best[p[0]] for p in links[i]), sum(count[p] for p in links[i]))
                     for i in links}
    assert sum(f[0] == 0 for f in facts.values()) == 4  # null, empty (twice), and the sign for a space


def test_groups_of_tokens(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = defaultdict(list)
    for r in alignment.token_groups(docs, *map(tokenizers.read_tokenizer, files)).orderBy("doc_id", "n").collect():
        assert r.n == len(found[r.doc_id])
        found[r.doc_id].append((list(r.a_ids), list(r.b_ids)))
    assert found == {i: g for i, t in enumerate(TEXTS) if (g := _groups(*_tokens(files, t or "")))}


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned(docs, *map(tokenizers.read_tokenizer, files)).collect() == []


def test_both_byte_level_encoders_agree(files):
    """The encoder in use reads the same file as the tokenizer it stands for."""
    theirs = Tokenizer.from_file(files[0])
    theirs.encode_special_tokens = True
    ours = tokenizers.encoder(tokenizers.read_tokenizer(files[0]))
    draw = random.Random(4)
    signs = [*map(chr, range(32, 127)), *" \n\t\r  　'", *"éüß漢語한😀👍🏽‍अن٣½", "'s", "'re", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 50))) for _ in range(3000)]
    assert ours.encode(texts) == [e.ids for e in theirs.encode_batch([f" {t}" for t in texts], add_special_tokens=False)]
