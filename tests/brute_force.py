"""A single-process pandas/NumPy version of the whole build, for tests only.

It follows the stated rules with plain Python tools (``ast.literal_eval``,
``str.split``, Python's ``re`` word tokens, dense NumPy cosine, pandas Pearson)
so that it shares no expression code with the Spark jobs it checks.  It holds
every table in memory and is meant for the small test folders.
"""

from __future__ import annotations

import ast
import math
import re
import string
from collections import Counter

import numpy as np
import pandas as pd

from affinity.functions.porter2 import stem
from affinity.functions.stopwords import ENGLISH_STOP_WORDS

STOP = frozenset(ENGLISH_STOP_WORDS)
_NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
_TOKEN = re.compile(r"(?u)\b\w\w+\b")


def read(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def parse_id(text):
    if text is None:
        return None
    m = _NUMBER.match(text)
    if not m:
        return None
    v = float(m.group(1))
    if math.isinf(v) or math.isnan(v) or abs(v) >= 2 ** 63:
        return None
    return int(v)


def literal_list(cell):
    if cell is None or not isinstance(cell, str):
        return None
    try:
        value = ast.literal_eval(cell.lstrip(" \t"))
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return None
    return value if isinstance(value, list) else None


def names(cell):
    out = []
    for d in literal_list(cell) or []:
        if isinstance(d, dict) and d.get("name") is not None:
            out.append(str(d["name"]))
    return out


def squash(name: str) -> str:
    return "".join(name.split())


def directors(cell):
    out = []
    for d in literal_list(cell) or []:
        if not isinstance(d, dict) or d.get("name") is None:
            continue
        job = d.get("job")
        if isinstance(job, str) and "director" in job.lower():
            out.append(squash(str(d["name"])))
    return out


def actors(cell, n=10, require_character=True):
    out = []
    for d in literal_list(cell) or []:
        if not isinstance(d, dict):
            continue
        if require_character and not ("character" in d and d["character"] != ""):
            continue
        out.append(d)
    return [squash(str(d["name"])) for d in out[:n] if d.get("name") is not None]


def overview_words(tagline, overview):
    text = (tagline if isinstance(tagline, str) else "") + " " + \
        (overview if isinstance(overview, str) else "")
    return [w.strip(string.punctuation) for w in text.split()]


def is_missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def filter_catalog(catalog: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    cat = catalog.copy()
    cat["tmdb_id"] = [parse_id(x) for x in cat["id"]]
    cat = cat[cat["tmdb_id"].notna()].copy()
    cat["tmdb_id"] = cat["tmdb_id"].astype("int64")
    linked = {parse_id(x) for x in links["tmdb_id"]} - {None}
    cat = cat[cat["tmdb_id"].isin(linked)]
    cat = cat.drop_duplicates(subset=["imdb_id", "tmdb_id"], keep="first")
    title_ok = [isinstance(t, str) and t != "" for t in cat["title"]]
    cat = cat[np.array(title_ok, dtype=bool) & cat["vote_count"].notna().values
              & cat["vote_average"].notna().values]
    return cat


def priors(rows: pd.DataFrame) -> tuple[float, float]:
    return float(rows["vote_count"].quantile(0.9)), float(rows["vote_average"].mean())


def clean_movies(catalog, links, do_stem=True) -> pd.DataFrame:
    cat = filter_catalog(catalog, links).copy()
    m, c = priors(cat)
    v, r = cat["vote_count"].astype(float), cat["vote_average"].astype(float)
    score = (v * r + m * c) / (v + m)
    cat["imdb_score"] = np.where(v >= m, score, np.nan)
    cat["genres"] = [names(g) for g in cat["genres"]]
    words = [overview_words(t, o) for t, o in zip(cat["tagline"], cat["overview"])]
    cat["overview"] = [[stem(w) for w in ws] if do_stem else ws for ws in words]
    return cat[["tmdb_id", "title", "genres", "overview", "imdb_score"]].reset_index(drop=True)


def prune(lists, counts):
    return [[x for x in lst if counts[x] != 1] for lst in lists]


def clean_keywords(keywords, movies, do_stem=True) -> pd.DataFrame:
    ids = set(movies["tmdb_id"])
    kw = keywords[keywords["id"].isin(ids)]
    lists = [names(k) for k in kw["keywords"]]
    counts = Counter(x for lst in lists for x in lst)
    pruned = prune(lists, counts)
    if do_stem:
        pruned = [[stem(x) for x in lst] for lst in pruned]
    return pd.DataFrame({"tmdb_id": kw["id"].astype("int64").values, "keywords": pruned})


def clean_credits(credits, movies) -> pd.DataFrame:
    dirs = [directors(c) for c in credits["crew"]]
    counts = Counter(x for lst in dirs for x in lst)
    dirs = [lst[:3] * 2 for lst in prune(dirs, counts)]
    acts = [actors(c) for c in credits["cast"]]
    out = pd.DataFrame({"tmdb_id": credits["id"].astype("int64").values, "actors": acts,
                        "director": dirs})
    return out[out["tmdb_id"].isin(set(movies["tmdb_id"]))].reset_index(drop=True)


def clean_ratings(ratings, movies, links=None) -> pd.DataFrame:
    r = ratings[ratings["rating"].notna()].copy()
    if links is not None:
        lk = {mid: parse_id(t) for mid, t in zip(links["movie_id"], links["tmdb_id"])}
        r["tmdb_id"] = [lk.get(x) for x in r["movie_id"]]
        r = r[r["tmdb_id"].notna()]
        r["tmdb_id"] = r["tmdb_id"].astype("int64")
    else:
        r["tmdb_id"] = r["movie_id"]
    r = r[r["tmdb_id"].isin(set(movies["tmdb_id"]))]
    return r.groupby(["user_id", "tmdb_id"], as_index=False)["rating"].mean()


def merge_features(movies, keywords, credits) -> pd.DataFrame:
    f = movies.merge(keywords, on="tmdb_id", how="inner")
    f = f.merge(credits[["tmdb_id", "actors", "director"]], on="tmdb_id", how="left")
    for col in ("actors", "director"):
        f[col] = [x if isinstance(x, list) else [] for x in f[col]]
    return f


def item_table(movies, features) -> pd.DataFrame:
    ids = set(features["tmdb_id"])
    it = movies[movies["tmdb_id"].isin(ids)].drop_duplicates(subset=["tmdb_id"], keep="first")
    return it[["tmdb_id", "title", "imdb_score"]].reset_index(drop=True)


def documents(features, signal):
    if signal == "genres":
        return [" ".join(g) for g in features["genres"]]
    if signal == "crew":
        return [" ".join(d + a) for d, a in zip(features["director"], features["actors"])]
    if signal == "content":
        return [" ".join(k + o * 2) for k, o in zip(features["keywords"], features["overview"])]
    raise KeyError(signal)


def terms(doc, ngram_max=1, stop=STOP):
    toks = [t for t in _TOKEN.findall(doc.lower()) if t not in stop]
    out = list(toks)
    if ngram_max >= 2:
        out += [f"{a} {b}" for a, b in zip(toks, toks[1:])]
    return out


def tfidf(docs, ngram_max, min_df):
    bags = [Counter(terms(d, ngram_max)) for d in docs]
    n = len(docs)
    df = Counter(t for b in bags for t in b)
    floor = min_df if isinstance(min_df, int) else min_df * n
    vocab = sorted(t for t, c in df.items() if c >= floor)
    index = {t: i for i, t in enumerate(vocab)}
    mat = np.zeros((n, len(vocab)))
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    for i, b in enumerate(bags):
        for t, c in b.items():
            if t in index:
                mat[i, index[t]] = c * idf[t]
    norms = np.linalg.norm(mat, axis=1)
    nz = norms > 0
    mat[nz] = mat[nz] / norms[nz, None]
    return mat, vocab, {t: df[t] for t in vocab}, idf


def at9(x):
    return np.round(np.asarray(x, dtype=float) * 1e9) / 1e9


def cosine_pairs(features, signal, ngram_max, min_df, min_score=0.1):
    docs = documents(features, signal)
    mat, *_ = tfidf(docs, ngram_max, min_df)
    sims = mat @ mat.T
    ids = features["tmdb_id"].to_numpy()
    best = {}
    n = len(ids)
    for i in range(n):
        for j in range(i + 1, n):
            s = float(min(1.0, max(-1.0, sims[i, j])))
            if ids[i] == ids[j] or not s > 0:
                continue
            if min_score is not None and at9(s) < min_score:
                continue
            key = (min(ids[i], ids[j]), max(ids[i], ids[j]))
            best[key] = max(best.get(key, -2.0), s)
    return pd.DataFrame([(a, b, s) for (a, b), s in best.items()],
                        columns=["movie1_id", "movie2_id", "similarity_score"])


def pearson_pairs(ratings):
    wide = ratings.pivot_table(index="user_id", columns="tmdb_id", values="rating")
    corr = wide.corr(method="pearson", min_periods=7)
    out = []
    cols = list(corr.columns)
    counts = wide.notna().astype(int)
    co = counts.T @ counts
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            s = corr.at[a, b]
            if not np.isnan(s):
                out.append((a, b, int(co.at[a, b]), float(min(1.0, max(-1.0, s)))))
    return pd.DataFrame(out, columns=["movie1_id", "movie2_id", "co_raters", "similarity_score"])


def finalize(pairs, items, k, threshold=0.1):
    p = pairs[at9(pairs["similarity_score"]) >= threshold].copy()
    p["_s9"] = at9(p["similarity_score"])
    p = p.sort_values(["movie1_id", "_s9", "movie2_id"], ascending=[True, False, True])
    p = p.groupby("movie1_id", group_keys=False).head(k)
    ids = set(items["tmdb_id"])
    p = p[p["movie1_id"].isin(ids) & p["movie2_id"].isin(ids)].copy()
    p["similarity_score"] = np.round(at9(p["similarity_score"].to_numpy()) * 1000) / 1000
    return p[["movie1_id", "movie2_id", "similarity_score"]].reset_index(drop=True)


SIGNALS = {"genres": (2, 0.01, 150), "crew": (1, 2, 200), "content": (1, 0.01, 200)}


def build(data_dir: str) -> dict[str, pd.DataFrame]:
    """Every intermediate and final table of the build, by name."""
    catalog, links = read(data_dir, "movie_catalog"), read(data_dir, "movie_links")
    keywords, credits = read(data_dir, "movie_keywords"), read(data_dir, "movie_credits")
    ratings = read(data_dir, "movie_ratings")
    movies = clean_movies(catalog, links)
    kw = clean_keywords(keywords, movies)
    cr = clean_credits(credits, movies)
    rt = clean_ratings(ratings, movies)
    features = merge_features(movies, kw, cr)
    items = item_table(movies, features)
    out = {"clean_movies": movies, "clean_keywords": kw, "clean_credits": cr,
           "clean_ratings": rt, "merge_features": features, "item_table": items}
    for signal, (ng, mdf, k) in SIGNALS.items():
        raw = cosine_pairs(features, signal, ng, mdf)
        out[f"raw_{signal}"] = raw
        out[f"{signal}_edges"] = finalize(raw, items, k)
    pearson = pearson_pairs(rt)
    out["raw_pearson"] = pearson
    positive = pearson[pearson["similarity_score"] > 0][["movie1_id", "movie2_id",
                                                         "similarity_score"]]
    out["rating_edges"] = finalize(positive, items, 150)
    return out


def recommend(items, edges: dict[str, pd.DataFrame], seed, weights=None, limit=20):
    weights = weights or {"genres": 0.30, "crew": 0.20, "content": 0.40, "ratings": 0.10}
    total = {}
    for signal, e in edges.items():
        for a, b, s in zip(e["movie1_id"], e["movie2_id"], e["similarity_score"]):
            if seed not in (a, b):
                continue
            nb = b if a == seed else a
            total[nb] = total.get(nb, 0.0) + (0.0 if is_missing(s) else s) * weights[signal]
    titles = dict(zip(items["tmdb_id"], items["title"]))
    rows = [(n, titles[n], s) for n, s in total.items() if n != seed and n in titles]
    rows.sort(key=lambda r: (-round(r[2], 9), r[0]))
    return pd.DataFrame(rows[:limit], columns=["tmdb_id", "title", "combined_score"])
