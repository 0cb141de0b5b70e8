"""Naive reference implementations of the operators, written directly from their definitions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import regex
import xxhash


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def compute_text_metrics(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return roots


def fingerprint(text: str | None, width: int = 3) -> int:
    words = split_on_whitespace(lower(text))
    shingles = ngrams(words, min(width, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_hamming_pairs(values, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_benchmark_hits(
    texts: list[str | None], items: list[tuple], width: int = 13
) -> list[tuple[set, list]]:
    """Return the matched word positions and matching benchmark item IDs for each text."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_alphanumeric(text):
            for ngram in ngrams(words, min(width, len(words))):
                ids_by_ngram[ngram].add(item_id)
    lengths, results = set(map(len, ids_by_ngram)), []
    for text in texts:
        positions, item_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(tokenize_alphanumeric(text), length)):
                if ngram in ids_by_ngram:
                    positions.update(range(start, start + length))
                    item_ids.update(ids_by_ngram[ngram])
        results.append((positions, sorted(map(str, item_ids - {None}))))
    return results


class UnigramModel:
    def __init__(self, texts: list[str | None]):
        self.counts = Counter(token for text in texts for token in self.tokens(text))
        self.total = self.counts.total()

    @staticmethod
    def tokens(text: str | None) -> list[str | None]:
        return [*split_on_whitespace(lower(text)), None]

    def score(self, text: str | None) -> tuple[int, int, float]:
        counts = [self.counts[token] for token in self.tokens(text)]
        denominator = self.total + 0.1 * (len(self.counts) + 1)
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.1) / denominator) for count in counts),
        )


class PPMModel:
    """Prediction by partial matching (PPM), backing off from the longest context with symbol exclusion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        event_counts = Counter(event for text in texts for event in self.events(text))
        for (context, symbol), count in event_counts.items():
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += count

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = b"\xff" * self.order + lower(text).encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                denominator = sum(
                    count for other, count in counts.items() if other not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / denominator
                escape_prob *= len(counts) / denominator
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


def adaptive_log10p(text: str | None, order: int) -> float:
    """Return the log10 probability under adaptive PPM, updating all context counts after scoring each byte."""
    model, log10p = PPMModel([], order), 0.0
    for context, symbol in model.events(text):
        log10p += math.log10(model.probability(context, symbol))
        for start in range(order + 1):
            model.followers[context[start:]][symbol] += 1
    return log10p


def split_url(url: str | None) -> tuple[str, str]:
    host_and_path = re.split(r"[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return lower(host), slash + path


def match_url_rule(url: str | None, rules) -> tuple[str | None, str | None]:
    host, path = split_url(url)
    matches = [
        (rule_host + rule_path, action)
        for action, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(
        matches,
        key=lambda rule: (len(rule[0]), rule[1] == "allow"),
        default=(None, None),
    )


def find_phrase_matches(
    text: str | None, phrases: dict[str, str]
) -> list[tuple[int, str]]:
    words = tokenize_alphanumeric(text)
    return sorted(
        (start, label)
        for phrase, label in phrases.items()
        for start, ngram in enumerate(ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


def find_line_templates(
    texts: list[str | None], tree, count_duplicates: bool = False
) -> dict[str, dict[int, str]]:
    """Map each distinct text to its recurring templates, keyed by line number."""

    def mask_variables(tokens: list[str]) -> tuple[str, ...]:
        is_variable = [
            re.fullmatch(r"[!-~]+", token) and re.search(r"[0-9@]|://", token)
            for token in tokens
        ]
        digits_masked = [re.sub(r"\d+", "<*>", token) for token in tokens]
        return tuple(
            "<*>" if variable else token
            for token, variable in zip(digits_masked, is_variable)
        )

    def get_min_docs(n_tokens: int) -> int:
        return (
            min(tree.min_docs_long, tree.min_docs)
            if n_tokens > tree.max_short_tokens
            else tree.min_docs
        )

    lines, prefixes_by_leaf = [], defaultdict(set)
    for text in set(texts) - {None}:
        for line_no, line in enumerate(text.split("\n")):
            if tokens := split_on_whitespace(line):
                pattern = (
                    mask_variables(tokens)
                    if "".join(mask_variables(tokens)).strip("<*>")
                    else tuple(tokens)
                )
                prefix = mask_variables(tokens[: tree.leading_tokens])
                suffix = mask_variables(tokens[tree.leading_tokens :])
                lines.append((text, line_no, (len(tokens), prefix), pattern))
                if suffix and len(tokens) > tree.min_constants:
                    wildcard_leaf = (len(tokens), "<*>", suffix[: tree.min_constants])
                    lines.append((text, line_no, wildcard_leaf, pattern))
                    prefixes_by_leaf[wildcard_leaf].add(prefix)
    lines = [line for line in lines if len(prefixes_by_leaf[line[2]]) != 1]
    distinct_lines = {(text, leaf, pattern) for text, _, leaf, pattern in lines}
    n_docs = Counter(texts if count_duplicates else set(texts))
    support = Counter()
    for text, leaf, pattern in distinct_lines:
        support.update({(leaf, *field): n_docs[text] for field in enumerate(pattern)})
    templates = defaultdict(list)
    texts_by_template = defaultdict(set)
    for text, line_no, leaf, pattern in lines:
        counts = [support[leaf, *field] for field in enumerate(pattern)]
        n_constants = min(
            len(pattern),
            max(math.ceil(tree.similarity * len(pattern)), tree.min_constants),
        )
        if (min_support := sorted(counts)[-n_constants]) >= get_min_docs(len(pattern)):
            template = " ".join(
                token if count >= min_support else "<*>"
                for token, count in zip(pattern, counts)
            )
            templates[text, line_no].append(template)
            texts_by_template[template].add(text)
    doc_freq = {
        template: sum(n_docs[doc] for doc in texts_by_template[template])
        for template in texts_by_template
    }
    recurring = {text: {} for text in texts}
    for (text, line_no), candidates in templates.items():
        if doc_freq[most_frequent := max(candidates, key=doc_freq.get)] >= get_min_docs(
            len(most_frequent.split(" "))
        ):
            recurring[text][line_no] = most_frequent
    return recurring


def mine_hard_negatives(
    rows: list[tuple], anchor_ids, top_k: int = 5, percent_range: tuple = (80, 100)
) -> list[tuple]:
    """Mine hard negatives by brute force from (id, label, vector) rows. Vector components must be finite."""
    labels = {vec_id: label for vec_id, label, _ in rows}
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, _, vector in rows
    }
    triplets = []
    for anchor in anchor_ids:
        scores = {
            other: sum(a * b for a, b in zip(vectors[anchor], vectors[other]))
            for other in vectors
        }
        ranking = sorted(
            vectors.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for pos_rank, positive in enumerate(
            [n for n in ranking if labels[n] == labels[anchor]][:top_k], 1
        ):
            low, high = (percent * scores[positive] for percent in percent_range)
            candidates = [
                n
                for n in ranking
                if labels[n] != labels[anchor] and low <= 100 * scores[n] <= high
            ]
            for neg_rank, negative in enumerate(candidates[:top_k], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        neg_rank,
                        negative,
                        scores[positive],
                        scores[negative],
                        pos_rank,
                    )
                )
    return sorted(triplets)


def importance_weights(
    texts: list[str | None], target_texts: list[str | None], max_words: int = 1
) -> list[tuple]:
    """Return the feature count and importance weight of each text."""

    def hash_features(text: str | None) -> list[int]:
        grams = [
            gram
            for width in range(1, max_words + 1)
            for gram in ngrams(tokenize_alphanumeric(text), width)
        ]
        return [zlib.crc32(" ".join(gram).encode()) % 10_000 for gram in grams]

    features = list(map(hash_features, texts))
    raw, target = (
        Counter(b for buckets in corpus for b in buckets)
        for corpus in (features, map(hash_features, target_texts))
    )
    n_raw = raw.total() + 10_000
    n_target = target.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000 * math.log((target[b] + 1) * n_raw / ((raw[b] + 1) * n_target))
        )
        for b in raw
    }
    return [
        (len(buckets), sum(map(log_ratios.get, buckets)) // max(len(buckets), 1))
        for buckets in features
    ]


def gumbel_noise(doc_id: int | None) -> int:
    digest = hashlib.sha256(
        f"2024:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def find_identifier_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_card_number(value: str) -> bool:
        luhn_terms = [
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def discover_spans(
    texts: list[str], candidate_pattern: str, rounds: int = 4
) -> list[list[tuple[str, int, int]]]:
    """Return each text's `candidate_pattern` matches discovered by bootstrapping with confidence >= 0.7."""
    word = r"(?:\p{Han}|[^\P{L}\p{Han}]++)"
    separator = r"\P{L}{0,4}+"
    values_by_pattern = defaultdict(set)
    for text in texts:
        segments = re.split(candidate_pattern, text, flags=re.ASCII)
        for before, value, after in zip(
            segments, re.findall(candidate_pattern, text, re.ASCII), segments[1:]
        ):
            left, right = (
                re.sub(r"(?a)\s+", " ", lower(window))
                for window in (before[-64:], after[:64])
            )
            contexts = [
                ("left", regex.search(rf"(?:{word}{separator}){{{n}}}\Z", left))
                for n in (1, 2, 3)
            ]
            for pattern_type, match in [
                *contexts,
                ("right", regex.match(separator + word, right)),
            ]:
                if match:
                    values_by_pattern[pattern_type, match[0]].add(value)
            if len(value) <= 64:
                values_by_pattern[
                    "shape", re.sub("[0-9]", "9", re.sub("[A-Za-z]+", "a", value))
                ].add(value)

    labelled = {}
    for value in set().union(*values_by_pattern.values()):
        if kinds := {kind for kind, *_ in find_identifier_spans(value)}:
            labelled[value] = (
                10**6,
                min(kinds, key=["email", "ip", "card", "phone"].index),
            )
    seeds = set(labelled)
    for _ in range(rounds):
        predictions_by_value = defaultdict(list)
        for (pattern_type, _), values in values_by_pattern.items():
            votes = Counter()
            for score, kind in map(labelled.get, values & labelled.keys()):
                votes[kind] += score
            for value in values - labelled.keys() if votes else ():
                top_kind = max(votes, key=lambda kind: (votes[kind], kind))
                predictions_by_value[value].append(
                    (
                        pattern_type == "shape",
                        votes.total() // (len(values) + 1),
                        top_kind,
                    )
                )
        for value, predictions in predictions_by_value.items():
            if (
                max_confidence := max(confidence for _, confidence, _ in predictions)
            ) >= 700_000:
                labelled[value] = (max_confidence, max(predictions)[2])
    discovered = labelled.keys() - seeds
    matches_per_text = [
        re.finditer(candidate_pattern, text, re.ASCII) for text in texts
    ]
    return [
        [
            (labelled[match[0]][1], *match.span())
            for match in matches
            if match[0] in discovered
        ]
        for matches in matches_per_text
    ]


def match_notice_labels(
    text: str | None, templates: list[dict], tolerance: int = 3
) -> set[str]:
    words = tokenize_alphanumeric(text)

    def occurs_near(phrase: list[str], position: int) -> bool:
        positions = range(max(position - tolerance, 0), position + tolerance + 1)
        return any(words[i : i + len(phrase)] == phrase for i in positions)

    def matches_at(template: dict, start: int) -> bool:
        weighted_words = enumerate(zip(template["words"], template["weights"]), start)
        return (
            all(
                occurs_near(phrase["words"], start + phrase["offset"])
                for phrase in template["phrases"]
            )
            and sum(
                weight
                for position, (word, weight) in weighted_words
                if occurs_near([word], position)
            )
            >= 0.75
        )

    return {
        template["label"]
        for template in templates
        if any(
            matches_at(template, start)
            for start in range(-len(template["words"]), len(words))
        )
    }


def find_frequent_lines(docs: list[tuple[str | None, str]], rules) -> list[list[str]]:
    """For each (host, text) pair, return the lines that exceed the host's document frequency threshold."""

    def normalise(line: str) -> str:
        return " ".join(split_on_whitespace(re.sub("[0-9]", "0", lower(line))))

    docs_per_host = Counter(host for host, _ in docs)
    doc_freq = Counter(
        (host, line)
        for host, text in docs
        for line in set(map(normalise, text.split("\n")))
    )

    def is_frequent(host: str | None, line: str) -> bool:
        threshold = max(
            rules.free_docs,
            min(rules.max_host_share * docs_per_host[host], rules.max_docs),
        )
        return line != "" and doc_freq[host, line] > threshold

    return [
        [line for line in text.split("\n") if is_frequent(host, normalise(line))]
        for host, text in docs
    ]


def ngram_overlap_ratios(
    labelled: list[tuple[str, str]], texts: list[str]
) -> list[dict[str, float]]:
    """Return the fraction of each text's byte 4-grams found in each language's exact n-gram set."""

    def count_ngrams(text: str) -> Counter:
        data = b" ".join(
            [b"", *re.findall(rb"[a-z\x80-\xff]+", lower(text).encode()), b""]
        )
        return Counter(data[i : i + 4] for i in range(len(data) - 3))

    counts_by_lang = defaultdict(Counter)
    for lang, text in labelled:
        counts_by_lang[lang].update(count_ngrams(text))
    totals = {lang: counts.total() for lang, counts in counts_by_lang.items()}

    def is_in_profile(lang: str, gram: bytes) -> bool:
        max_freq = max(
            counts_by_lang[other][gram] / total for other, total in totals.items()
        )
        return counts_by_lang[lang][gram] / totals[lang] >= max(2e-6, 0.1 * max_freq)

    profiles = {
        lang: {gram for gram in counts if is_in_profile(lang, gram)}
        for lang, counts in counts_by_lang.items()
    }
    return [
        {
            lang: sum(counts[gram] for gram in counts.keys() & profile) / counts.total()
            for lang, profile in profiles.items()
        }
        for counts in map(count_ngrams, texts)
    ]
