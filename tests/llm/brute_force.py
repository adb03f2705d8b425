"""Brute-force reference implementations. Documents are (id, text) pairs with non-null text."""

import base64
import math
import re
import struct
import zlib
from collections import Counter
from functools import cache
from hashlib import sha256

import tiktoken
import xxhash
from tokenizers import Tokenizer

from shoptrail.llm.segments import SPLIT_PATTERN, tokenizer_file


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text):
    return text.encode().lower().decode()


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sliding_windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def quality_measurements(docs):
    for doc_id, text in docs:
        tokens = words(text)
        lines = [line for line in text.split("\n") if words(line)]
        ngram_counts = Counter(ngrams := sliding_windows(tokens, 5))
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        symbol_count, failed = sum(map(text.count, "#*$%&|<>")), len(
            tokens
        ) < 10 or 5 * len(repeated_positions) > len(tokens)
        yield doc_id, len(tokens), sum(map(len, tokens)), symbol_count, len(
            lines
        ) - len(set(lines)), len(repeated_positions), failed


@cache
def ranks():
    entries = map(
        bytes.split,
        tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines(),
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@cache
def library_bpe():
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


def apply_bpe_merges(piece, merge_ranks):
    """Merge the lowest-ranked adjacent pair until no merges remain, choosing the leftmost pair on ties."""
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (merge_ranks[a + b], index)
        for index, (a, b) in enumerate(sliding_windows(parts, 2))
        if a + b in merge_ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [merge_ranks[part] for part in parts]


def bpe_digests(docs):
    for doc_id, text in docs:
        ids = library_bpe().encode_ordinary(text)
        yield doc_id, len(ids), digest(pack_ids(ids)), digest(text)


def fingerprint(text, shingle_size=3):
    tokens = words(lower(text))
    shingles = sliding_windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def components(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance `max_distance`."""
    component_map = {value: frozenset([value]) for value in fingerprints}
    for left in component_map:
        for right in component_map:
            if (
                left ^ right
            ).bit_count() <= max_distance and right not in component_map[left]:
                merged = component_map[left] | component_map[right]
                component_map.update(dict.fromkeys(merged, merged))
    return component_map


def expected_simhash_groups(docs):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    component_map = components([simhash for _, simhash in fingerprints])
    for doc_id, simhash in fingerprints:
        member_ids = [
            other_id
            for other_id, other_hash in fingerprints
            if other_hash in component_map[simhash] and other_id is not None
        ]
        yield doc_id, f"{simhash:016x}", min(member_ids, default=None)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_span_digests(docs, patterns):
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), priority, kind, match.end())
            for priority, (kind, (pattern, is_valid)) in enumerate(patterns.items())
            for match in re.finditer(pattern, text)
            if is_valid(match)
        )
        counts = Counter(kind for _, _, kind, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        yield doc_id, *(counts[kind] for kind in patterns), digest(serialized_spans)


def expected_token_checksums(docs):
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True

    def sort_key(doc):
        return (
            doc[0] is None,
            doc[0] or 0,
            int.from_bytes(xxhash.xxh64_digest(doc[1].encode(), 42), signed=True),
        )

    offset = 0
    for doc_id, text in sorted(docs, key=sort_key):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(ids), zlib.crc32(pack_ids(ids))
        offset += len(ids)


def expected_contamination(docs, benchmark_items):
    def extract_tokens(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(
            extract_tokens(text), min(13, len(extract_tokens(text)) or 1)
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = extract_tokens(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(sliding_windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        serialized_ids = ",".join(sorted(map(str, matched_ids)))
        yield doc_id, len(tokens), len(matched_positions), len(matched_ids), digest(
            serialized_ids
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(tokens)


def tokenize(text):
    return [*words(lower(text)), "end of text"]


class KneserNey:
    """Reference n-gram language model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(ngram[1:] for ngram in self.counts[size + 1])
        self.discounts = {
            size: self.estimate(Counter(counts.values()))
            for size, counts in self.counts.items()
        }
        self.total, self.freed = Counter(), Counter()
        for size, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[size][min(count, 3)]

    @staticmethod
    def estimate(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(discounts) > 0:
                return 0, *discounts
        return 0, 0.5, 1, 1.5

    def ngrams(self, text):
        return sliding_windows(
            ["start of text"] * (self.order - 1) + tokenize(text), self.order
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.total[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.total[context]

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(ngram)) for ngram in self.ngrams(text)
        )


def expected_model_scores(docs):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    model = KneserNey([text for doc_id, text in docs if not is_held_out(doc_id)], 3)
    total_tokens = model.words.total()
    for doc_id, text in docs:
        counts = [model.words[token] for token in tokenize(text)]
        unigram_score = math.fsum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (len(model.words) + 1)))
            for count in counts
        )
        yield doc_id, is_held_out(doc_id), len(counts), sum(
            map(bool, counts)
        ), total_tokens, unigram_score, model.score(text)
