"""Moved middles, web archives and repaired conversations against plain versions, on rows made up here."""

from __future__ import annotations

import gzip
import hashlib
import heapq
import random
import re

import numpy as np
import pytest

pytest.importorskip("airq.llm.common")

from airq.llm import archives, conversations, infill


def test_characters_and_bytes_convert_both_ways():
    text = "aé漢🙂b\né" * 3 + "z"
    data = np.frombuffer(text.encode(), np.uint8)
    wide, places = infill.WideCharacters(data), np.arange(len(text) + 1)
    offsets = np.array([len(text[:i].encode()) for i in places])
    assert (wide.to_bytes(places) == offsets).all() and (wide.to_characters(offsets) == places).all()


def test_middles_move_and_come_back(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab é🙂\n<S", k=rng.randint(1, 40))) for _ in range(300)]
    texts += ["", None, "\n", "\n\n", "holds <P> itself", "漢" * 300_000 + "\n" + "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, form string, lines int")
    docs = docs.union(docs.where("doc_id = 0"))
    got = infill.moved_middles(docs, share=90).withColumn("restored", infill.restored_text()).collect()
    assert len(got) == len(texts) + 1 and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = texts[r.doc_id] or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert r.restored == text and r.lines == len(units)
        draws = [int(hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            assert r.form == "plain" and r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        low, high = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert infill.moved_middles(docs.limit(0)).count() == 0


def test_pages_come_back_from_archives(spark, tmp_path):
    html = ["<p>one</p>", "<p>é漢</p>\r\n\r\nWARC/1.1\r\n", "", None, "<p>one</p>", "x" * 3_000_000, "<p>one</p>", "last"]
    pages = [(i, None if i == 2 else f"https://example.org/{i} \n", h, "clash") for i, h in enumerate(html)]
    pages += [(None, "https://example.org/none", "<p>one</p>", "clash"), pages[7]]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, archive string").repartition(3)
    whole = archives.write_archives(df, str(tmp_path / "whole"))
    blocks = archives.make_seekable(whole, str(tmp_path / "seekable"))
    got = archives.read_archives(blocks).collect()
    assert len(got) == len(pages)
    largest = {}
    for i, h in enumerate(html):
        largest[h or ""] = i
    for r in got:
        text = "<p>one</p>" if r.page_id is None else html[r.page_id] or ""
        first = largest[text]
        assert r.payload_bytes == len(text.encode()) and r.payload_digest == archives.payload_digest(text.encode())
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == first else ("revisit", first))
        assert r.payload is None if r.refers_to is not None else r.payload.decode() == text

    # The index alone finds each record: a member inflates by itself.
    for name in {r.archive.removeprefix("file://") for r in blocks.collect()}:
        data = open(name, "rb").read()
        entries = [line.split("\t") for line in open(f"{name}.idx").read().splitlines()]
        assert sum(int(size) for _, size, _ in entries) == len(data)
        for offset, size, record in entries:
            member = gzip.decompress(data[int(offset) : int(offset) + int(size)])
            assert member.startswith(b"WARC/1.1\r\n") and record.encode() in member


def test_archives_of_any_members_and_damaged_ones(spark, tmp_path):
    records = [archives.warc_record(i, None, b"p" * i, None, "2025-01-01T00:00:00Z") for i in range(5)]
    names = {
        "members": b"".join(map(gzip.compress, records)), "halves": gzip.compress(records[0] + records[1][:50]) + gzip.compress(records[1][50:]),
        "empty": b"", "cut": gzip.compress(b"".join(records))[:-20],
    }
    for name, data in names.items():
        (tmp_path / name).write_bytes(data)
    df = lambda *found: spark.createDataFrame([(f"file://{tmp_path / n}",) for n in found], "archive string")
    read = archives.read_archives(archives.make_seekable(df("members", "halves", "empty"), str(tmp_path / "new")))
    assert sorted(r.payload_bytes for r in read.collect()) == [0, 0, 1, 1, 2, 3, 4]
    with pytest.raises(Exception, match="ends within"):
        archives.make_seekable(df("cut"), str(tmp_path / "newer"))
    nothing = archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert archives.read_archives(archives.make_seekable(nothing, str(tmp_path / "none2"))).count() == 0


def cheapest_repair(turns):
    """By dynamic programming over (turns done, last role): faults, cost, edits and the turns left."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(conversations.SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "-", ())], set()
    while True:
        cost, edits, i, last, left = heapq.heappop(queue)
        if i == len(turns) and last in "-a":
            return faults, cost, edits, left
        if (i, last) in done:
            continue
        done.add((i, last))
        made = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, edits + "I", i, made[0], (*left, (made, ""))))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, last, left))
            if faults[i] in ("", "truncated"):
                extra = 5 * bool(faults[i])
                if role[:1] and last + role[0] in ("-s", "-u", "su", "ua", "au"):
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, role[0], (*left, (role, text))))
                heapq.heappush(queue, (cost + 1 + extra, edits + "R", i + 1, made[0], (*left, (made, text))))


def test_conversations_are_repaired_at_the_least_cost(spark):
    # The turns are made up for this test.
    rng = random.Random(4)
    rows = []
    for conversation in [*range(150), None]:
        for i in range(90 if conversation in (3, None) else rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]) if rng.random() < 0.4 else ("user", "assistant")[i % 2]
            text = rng.choice(["", " \t", None, "Cut off", "Yes.", f"Turn {i}"]) if rng.random() < 0.3 else f"Turn {i}. "
            rows += [(conversation, rng.choice([i, i, i, i, i + 2, None]), role, text, "clash")] * rng.choice([1, 1, 1, 1, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    repaired, reports = conversations.repair_conversations(turns.repartition(5))
    left = {}
    for r in repaired.orderBy("place", "number").collect():
        left.setdefault(r.conversation, []).append((r.role, r.text))
    digests = {r.conversation: r.repaired_sha256 for r in conversations.conversation_digests(repaired).collect()}
    said = lambda value: " " if value is None else value
    got = reports.collect()
    assert len(got) == 151
    for r in got:
        mine = sorted(((t is not None, t or 0), said(role), said(text)) for c, t, role, text, _ in rows if c == r.conversation)
        faults, cost, edits, kept = cheapest_repair(mine)
        assert (r.cost, r.audit, left.get(r.conversation, [])) == (cost, edits, list(kept))
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))
        numbers = [t for (known, t), _, _ in mine if known]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        if kept:
            assert digests[r.conversation] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    repaired, reports = conversations.repair_conversations(turns.limit(0))
    assert repaired.count() == reports.count() == 0
