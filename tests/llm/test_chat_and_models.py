"""Chat turns, insults and benchmark items here are made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tidemark.llm import chat, jobs

CHATS = {
    1: [(0, "user", "hello"), (1, "assistant", "a \\ b <turn x> </turn>\n \\<")], 2: [(0, "user", "hello"), (1, "assistant", "other é 日本")],
    3: [(0, "user", "hello"), (1, "assistant", "other é 日本"), (2, None, None), (3, "assistant", "")], 4: [(0, "assis>tant\\", "<|endoftext|>")],
    5: [(0, "user", "hello"), (0, "user", "hello"), (1, "assistant", "x" * 9000)],
}


def test_chats_come_back_from_the_tree(spark, vocabularies):
    rows = [(c, t, r, x) for c, turns in CHATS.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {r.conv_id: r for r in jobs.digest_conversations(turns).collect()}
    assert sorted(found) == sorted(CHATS)
    for c, said in CHATS.items():
        learned = "".join(x or "" for _, r, x in said if r == "assistant")
        assert found[c].turns_sha256 == sha("".join(f"{r or ''}\n{x or ''}\n" for _, r, x in said))
        assert (found[c].n_turns, found[c].loss_chars, found[c].loss_sha256) == (len(said), len(learned), sha(learned))
    assert jobs.digest_conversations(turns.filter("false")).count() == 0


def test_a_token_sees_its_own_conversation_and_nothing_else(spark, vocabularies):
    r = random.Random(8)
    chats = [[]]
    for _ in range(60):  # branches of branches
        begin = r.choice(chats)
        chats.append(begin[:r.randint(0, len(begin))] + [(r.choice(["user", "assistant"]), r.choice("abcd") * r.randint(1, 3)) for _ in range(r.randint(1, 5))])
    rows = [(c if c else None, i, role, text) for c, said in enumerate(chats) for i, (role, text) in enumerate(said)] + [(None, 0, "user", "no id")]
    tree = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))[0].collect()
    tree.sort(key=lambda n: n.start)
    stream = [t for n in tree for t in n.token_ids]
    tokenizer = Tokenizer.from_file(vocabularies + "/byte_bpe_50k.json")
    order = []
    for node in tree:
        above = [t for lo, hi in node.ancestors for t in stream[lo:hi]]
        assert stream[node.start:node.end] == node.token_ids and node.position == len(above)
        assert all(a[1] <= b[0] for a, b in zip(node.ancestors, node.ancestors[1:]))
        order.append(tokenizer.decode(above + node.token_ids, skip_special_tokens=False))
    prefixes = {"".join(f"<turn {role}>{text}</turn>\n" for role, text in said[:i + 1]) for said in chats for i in range(len(said))}
    assert sorted(order) == sorted(prefixes | {"<turn user>no id</turn>\n"})
    for text in prefixes:  # depth first: what continues a node follows it in one piece
        places = [i for i, other in enumerate(order) if other.startswith(text)]
        assert places == list(range(order.index(text), order.index(text) + len(places)))


def test_a_conversation_of_ten_thousand_turns_comes_back(spark, vocabularies):
    said = [(1, i, "assistant" if i % 2 else "user", f"turn {i} " + "words " * (i % 9)) for i in range(10_000)]
    found = jobs.digest_conversations(spark.createDataFrame(said + [(2, *t[1:]) for t in said[:5000]], "conv_id bigint, turn int, role string, text string"))
    sha = lambda rows: hashlib.sha256("".join(f"{r}\n{x}\n" for _, _, r, x in rows).encode()).hexdigest()
    assert {(r.conv_id, r.n_turns, r.turns_sha256) for r in found.collect()} == {(1, 10_000, sha(said)), (2, 5000, sha(said[:5000]))}
