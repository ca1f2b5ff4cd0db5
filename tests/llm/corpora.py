"""Synthetic test documents and naive reference implementations of the operators."""

import base64
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import regex
import tiktoken

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "id",
    "count",
    "node",
    "fingerprint",
    "_page",
    "_salt",
    "_slice",
    "a.b `c`",
)
SCHEMAS = {
    "documents": dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    ),
    "labels": dict(doc_id="int64", quality="int32"),
    "pages": dict(page_id="int64", url="string"),
    "conversations": dict(conv_id="int64", turn="int64", role="string", text="string"),
}
_SYLLABLES = "ka lo mi ter an ve su dré ñi pol est ri on ba tu che 한 ger".split()


def generate_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with unique words."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def documents(spark, rows, extra_columns=CONFLICTING_COLUMN_NAMES):
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and extra columns filled with their own names."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], "int64"),
        "text": pa.array([row[1] for row in rows], "string"),
    }
    columns |= {name: pa.array([name] * len(rows), "string") for name in extra_columns}
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def assert_extra_columns_preserved(
    rows, extra_columns=CONFLICTING_COLUMN_NAMES
) -> None:
    assert all(row[name] == name for row in rows for name in extra_columns)


def write_folder(folder, **tables) -> str:
    """Write Parquet tables and return the folder. Rows may omit trailing columns; omitted tables are written empty."""
    for name, column_types in SCHEMAS.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tiktoken_encoding(name: str, special_tokens=()) -> tiktoken.Encoding:
    """Build a reference tiktoken encoder from the same vocabulary file."""
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    special_ids = {
        token: token_id for token_id, token in enumerate(special_tokens, len(ranks))
    }
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_ids
    )


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = split_into_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def near_groups(rows, width: int = 5, percent: int = 75) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in its component) per row, comparing all pairs that share a shingle."""
    shingle_sets = [build_shingle_set(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for idx, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(idx)
    groups = [{idx} for idx in range(len(rows))]
    for (i, j), overlap in Counter(
        pair for docs in inverted_index.values() for pair in combinations(docs, 2)
    ).items():
        if (
            100 * overlap >= percent * len(shingle_sets[i] | shingle_sets[j])
            and groups[i] is not groups[j]
        ):
            merged = groups[i] | groups[j]
            for idx in merged:
                groups[idx] = merged
    member_ids = [
        [rows[idx][0] for idx in group if rows[idx][0] is not None] for group in groups
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def repeated_spans(texts, length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that occur more than once in the corpus."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    spans_by_text = []
    for content in contents:
        mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans_by_text.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans_by_text


def flag_repeated_ngrams(texts, width: int) -> list[bool]:
    """Flag texts that contain a repeated word n-gram, even if punctuation joins its ends to adjacent text."""

    def iter_ngrams(words):
        word_matches = [
            list(regex.finditer(r"\w+(?:['’-]\w+)*", word)) for word in words
        ]
        heads = [
            {word, word[matches[-1].start() :]} if matches else {word}
            for word, matches in zip(words, word_matches)
        ]
        tails = [
            {word, word[: matches[0].end()]} if matches else {word}
            for word, matches in zip(words, word_matches)
        ]
        for first, last in enumerate(range(width - 1, len(words))):
            inner = " ".join(words[first + 1 : last])
            yield from (
                f"{head} {inner} {tail}"
                for head in heads[first]
                for tail in tails[last]
            )

    ngrams_by_text = [list(iter_ngrams(split_into_words(text))) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [any(counts[ngram] > 1 for ngram in ngrams) for ngrams in ngrams_by_text]


def remove_byte_spans(text: str | None, spans) -> bytes:
    content = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del content[start:stop]
    return bytes(content)
