"""Plain-Python versions of the jobs, written for clarity, to check the Spark plans against.

They load whole tables into pandas and loop; only for small test tables.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import defaultdict
from fractions import Fraction

import pandas as pd


class ParseError(Exception):
    pass


def parse_json(text: str):
    """Strict JSON, except that strings may also be single-quoted. Raises ParseError."""
    s = text
    i = 0
    n = len(s)

    def ws(j):
        while j < n and s[j] in " \t\r\n":
            j += 1
        return j

    def string(j):
        q = s[j]
        j += 1
        out = []
        while j < n:
            c = s[j]
            if c == q:
                return "".join(out), j + 1
            if c == "\\":
                j += 1
                if j >= n:
                    raise ParseError("escape")
                e = s[j]
                if e == "u":
                    code = int(s[j + 1:j + 5], 16)
                    j += 5
                    if 0xD800 <= code < 0xDC00 and s[j:j + 2] == "\\u":
                        low = int(s[j + 2:j + 6], 16)
                        code = 0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)
                        j += 6
                    out.append(chr(code))
                    continue
                mapping = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
                if e not in mapping:
                    raise ParseError("bad escape")
                out.append(mapping[e])
                j += 1
                continue
            if ord(c) < 0x20:
                raise ParseError("control char")
            out.append(c)
            j += 1
        raise ParseError("unterminated string")

    def value(j):
        j = ws(j)
        if j >= n:
            raise ParseError("eof")
        c = s[j]
        if c == "{":
            obj = {}
            j = ws(j + 1)
            if j < n and s[j] == "}":
                return obj, j + 1
            while True:
                j = ws(j)
                if j >= n or s[j] not in "\"'":
                    raise ParseError("key")
                k, j = string(j)
                j = ws(j)
                if j >= n or s[j] != ":":
                    raise ParseError("colon")
                v, j = value(j + 1)
                obj[k] = v
                j = ws(j)
                if j < n and s[j] == ",":
                    j += 1
                    continue
                if j < n and s[j] == "}":
                    return obj, j + 1
                raise ParseError("object end")
        if c == "[":
            arr = []
            j = ws(j + 1)
            if j < n and s[j] == "]":
                return arr, j + 1
            while True:
                v, j = value(j)
                arr.append(v)
                j = ws(j)
                if j < n and s[j] == ",":
                    j += 1
                    continue
                if j < n and s[j] == "]":
                    return arr, j + 1
                raise ParseError("array end")
        if c in "\"'":
            return string(j)
        for lit, val in (("true", True), ("false", False), ("null", None)):
            if s.startswith(lit, j):
                return val, j + len(lit)
        k = j
        if k < n and s[k] == "-":
            k += 1
        if k < n and s[k] == "0":
            k += 1
        else:
            if k >= n or not s[k].isdigit():
                raise ParseError("number")
            while k < n and s[k].isdigit():
                k += 1
        isfloat = False
        if k < n and s[k] == ".":
            isfloat = True
            k += 1
            while k < n and s[k].isdigit():
                k += 1
        if k < n and s[k] in "eE":
            isfloat = True
            k += 1
            if k < n and s[k] in "+-":
                k += 1
            while k < n and s[k].isdigit():
                k += 1
        num = s[j:k]
        return (float(num) if isfloat else int(num)), k

    v, i = value(0)
    if ws(i) != n:
        raise ParseError("trailing text")
    return v


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def parse_lines(lines: pd.DataFrame) -> list[dict]:
    out = []
    for r in lines.itertuples(index=False):
        rec = {"source_file": r.source_file, "line_number": r.line_number, "line": r.line,
               "user_id": None, "name": None, "friends": None, "reason": None}
        try:
            obj = parse_json(r.line.strip())
            if not isinstance(obj, dict):
                raise ParseError("not an object")
        except (ParseError, ValueError, IndexError):
            rec["reason"] = "malformed"
            out.append(rec)
            continue
        uid = obj.get("user_id")
        name = obj.get("name")
        fr = obj.get("friends")
        rec["name"] = name if isinstance(name, str) else None
        if isinstance(uid, str):
            rec["user_id"] = uid
        else:
            rec["reason"] = "bad_user_id"
        if isinstance(fr, list) and all(isinstance(x, str) for x in fr):
            rec["friends"] = fr
        elif rec["reason"] is None:
            rec["reason"] = "bad_friends"
        out.append(rec)
    return out


def current_records(parsed: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in parsed:
        if r["user_id"] is None:
            continue
        cur = best.get(r["user_id"])
        if cur is None or (r["source_file"], r["line_number"]) > (cur["source_file"], cur["line_number"]):
            best[r["user_id"]] = r
    return best


def deduped_ratings(reviews: pd.DataFrame, records: dict) -> dict[tuple[str, str], tuple[int, int]]:
    """(user, business) -> (stars, n_reviews)."""
    groups: dict[tuple[str, str], list] = defaultdict(list)
    for r in reviews.itertuples(index=False):
        if r.user_id is None or r.business_id is None or r.stars is None or pd.isna(r.stars):
            continue
        if r.user_id not in records:
            continue
        date = None if pd.isna(r.date) else r.date
        groups[(r.user_id, r.business_id)].append((date is not None, date if date is not None else 0,
                                                   int(r.stars)))
    out = {}
    for k, rows in groups.items():
        has, d, st = max(rows, key=lambda x: (x[0], x[1], x[2]))
        out[k] = (st, len(rows))
    return out


def by_user(ratings: dict) -> dict[str, dict[str, int]]:
    u: dict[str, dict[str, int]] = defaultdict(dict)
    for (user, biz), (st, _) in ratings.items():
        u[user][biz] = st
    return u


def holdout(user_ratings: dict, seed: str = "42") -> dict[str, tuple[str, int]]:
    out = {}
    for u, rs in user_ratings.items():
        if len(rs) < 2:
            continue
        key = min((hashlib.md5(f"{seed}|{u}|{b}".encode()).hexdigest(), b) for b in rs)
        out[u] = (key[1], rs[key[1]])
    return out


def friends_of(records: dict, u: str) -> list[str]:
    rec = records.get(u)
    if rec is None or rec["friends"] is None:
        return []
    return sorted(set(f for f in rec["friends"] if f != u))


def _moments(t: dict, v: dict):
    mu = Fraction(sum(t.values()), len(t))
    mv = Fraction(sum(v.values()), len(v))
    common = [b for b in t if b in v]
    return mu, mv, common


def pearson(t: dict, v: dict) -> float:
    mu, mv, common = _moments(t, v)
    if not common:
        return 0.0
    num = sum((t[b] - mu) * (v[b] - mv) for b in common)
    a = sum((t[b] - mu) ** 2 for b in common)
    c = sum((v[b] - mv) ** 2 for b in common)
    if a == 0 or c == 0:
        return 0.0
    return float(num) / math.sqrt(float(a) * float(c))


def cross_mean(t: dict, v: dict) -> float:
    mu, mv, common = _moments(t, v)
    if not common:
        return 0.0
    num = sum((mu - t[b]) * (mv - v[b]) for b in common)
    d1 = sum((mu - t[b]) * (mv - t[b]) for b in common)
    d2 = sum((mu - v[b]) * (mv - v[b]) for b in common)
    if d1 * d2 > 0:
        return float(num) / math.sqrt(float(d1) * float(d2))
    return float(mu)


def predict_user(u: str, h: str, actual: int, records: dict, ur: dict, mode: str):
    """(n_neighbors, n_raters, baseline, predicted) for hiding u's rating of h."""
    t = {b: s for b, s in ur[u].items() if b != h}
    mu = sum(t.values()) / len(t)
    if mode == "standard":
        nbrs = [f for f in friends_of(records, u) if f in ur]
        baseline = mu
        weight = pearson
    else:
        ego = sorted(set([u] + friends_of(records, u)))
        ego = [m for m in ego if m in ur]
        anchor = ego[0]
        nbrs = [m for m in ego if m != anchor]
        baseline = sum(ur[anchor].values()) / len(ur[anchor])
        weight = cross_mean
    ws = 0.0
    wn = 0.0
    nr = 0
    for v in nbrs:
        if h not in ur[v]:
            continue
        nr += 1
        w = weight(t, ur[v])
        mv = sum(ur[v].values()) / len(ur[v])
        ws += w * (ur[v][h] - mv)
        wn += abs(w) if mode == "standard" else w
    ok = (wn > 1e-9) if mode == "standard" else (abs(wn) > 1e-9)
    return len(nbrs), nr, baseline, (baseline + ws / wn) if ok else None


class World:
    """Every derived table of one data folder, built in plain Python."""

    def __init__(self, data_dir: str):
        self.lines = load(data_dir, "user_lines")
        self.reviews = load(data_dir, "reviews")
        self.requests = load(data_dir, "target_requests")
        self.parsed = parse_lines(self.lines)
        self.records = current_records(self.parsed)
        self.ratings = deduped_ratings(self.reviews, self.records)
        self.user_ratings = by_user(self.ratings)
        self.holdout = holdout(self.user_ratings)

    def predictions(self, mode: str) -> dict[str, tuple]:
        out = {}
        for u, (h, a) in self.holdout.items():
            out[u] = (h, a) + predict_user(u, h, a, self.records, self.user_ratings, mode)
        return out
