"""Labelled URLs: sites that a text corpus does without, and ordinary ones.

Both kinds are made up anew, always the same, with the same top-level domains,
subdomains and kinds of paths, so that only the words of host and path differ.
"""

from __future__ import annotations

import random

from quaylake.llm.string_samples import WORDS

# Words of gambling, adult, pharmacy, loan, piracy, counterfeit and link-farm sites.
UNWANTED = """
adserver adult betting bonus-code casino cheap-pills cialis clickbait crack crypto-giveaway dating-girls escort fake-id
free-download free-money free-spins gambling get-rich hookup jackpot keygen link-farm loan-fast lottery malware nude
online-pharmacy payday payday-loans phishing pills poker popunder porn replica-watches roulette serial-keys sex slots spam
spam-farm sportsbet torrent viagra warez webcam-girls weight-loss-pills xxx
""".split()
DOMAINS = ["com", "net", "org", "info", "de", "fr", "es", "co.uk", "io", "example.com", "example.net", "example.org"]
SUBDOMAINS = ["", "", "", "www.", "www.", "blog.", "m.", "news.", "shop."]
SYLLABLES = [a + b for a in ("b", "d", "h", "k", "l", "m", "n", "r", "s", "t", "th", "w") for b in ("a", "e", "i", "o", "an", "er", "in", "on")]


def made_up_url(draw: random.Random, unwanted: bool) -> str:
    """One URL; an unwanted one has such a word in its host, and often in its path."""
    def word() -> str:
        return draw.choice(WORDS) if draw.random() < 0.6 else "".join(draw.choices(SYLLABLES, k=draw.randint(1, 4)))

    names = [word() for _ in range(draw.randint(1, 2))]
    steps = [draw.choice(["en", "fr", "de", "es", word(), str(draw.randrange(1000))]) for _ in range(draw.randint(0, 3))]
    if unwanted:
        names[draw.randrange(len(names))] = draw.choice(UNWANTED)
        if draw.random() < 0.4:
            steps.append(draw.choice(UNWANTED))
    if draw.random() < 0.2:
        names.append(str(draw.randrange(1000)))
    host = draw.choice(SUBDOMAINS) + draw.choice(["", "-"]).join(names) + "." + draw.choice(DOMAINS)
    return f"https://{host}/" + "/".join(steps) + draw.choice(["", "", "/", ".html"])


def labelled_urls(each: int = 8_000, seed: int = 1) -> list[tuple[str, int]]:
    """url and label: ``each`` unwanted URLs (1) and as many ordinary ones (0)."""
    draw = random.Random(seed)
    return [(made_up_url(draw, bool(label)), label) for label in (1, 0) for _ in range(each)]
