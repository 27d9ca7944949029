"""Small synthetic test tables with nulls, duplicates, ties, hot keys and malformed values."""

import random
from datetime import timedelta

from tests.support import ABSENT, DAY, NOON, make_delete_notice, make_post_json

WORDS = (
    "good bad fine meh very barely not isn't über GOOD battery Battery charger cable screen camera lens price "
    "refund #parcel late;again @name great! http://x.example/a straße 𝐛𝐢𝐠𝐠 été e\u0301te\u0301 ぬもらぴ 😡 €20 a|b it's"
).split() + [f"word{first}{second}" for first in "abcdef" for second in "uvwxyz"]
NAMES = [
    "Acme",
    "Acme",
    "Acme",
    "acme",
    "Zed Go",
    "Zed",
    "Café+",
    "CAFÉ+",
    "Acmeville",
    "",
    "",
    "",
]
STORED_BRANDS = ["Acme"] * 4 + ["Zed Go", "Café+", "", "a/b_c=d%20 [*]"] * 2
RESULTS = ["neg", "neg", "neu", "pos"] * 5 + [None, "", "POS", "neu "]
LOCATIONS = [
    None,
    "",
    " ",
    "None",
    " NONE",
    "Old  Town",
    "old\ttown ",
    "Étang",
    "none such",
]
TIMES = [
    "Thu Feb 29 11:59:30 +0000 2024",
    "Thu Feb 29 23:08:45 -0700 2024",
    "Fri Mar 01 00:10:00 +1300 2024",
    "Mon Feb 29 17:29:59 +0530 2024",
    "Sun Mar 10 02:30:00 +0000 2024",
    "Wed Dec 31 23:55:01 +0000 1969",
] * 5 + [
    "Fri Feb 30 12:00:00 +0000 2024",
    "Thu Feb 29 25:00:00 +0000 2024",
    "2024-02-29T12:00:00Z",
    "",
    None,
    ABSENT,
]
INVALID_BODIES = [
    None,
    "",
    " \t\n",
    "oops",
    "[]",
    "420",
    "null",
    '{"limit": {"track": 3}}',
    '{"id_str": "1", "text": "Ac',
]
FORM_DATES = [
    "02/29/2024 4:05 PM",
    "02/01/2024 9:00 AM",
    "02/15/2024",
    "02/16/2024",
    "01/01/0001",
    "12/31/9999 1:00 AM",
    "12/31/1969",
    "03/01/2024x",
    "02/30/2024",
    "2/9/2024",
    " 02/09/2024",
    "01/01/0000",
    "",
    None,
]
WORD_LISTS = [
    "battery|charger|cable|",
    "screen|camera|lens|wordau|",
    "price||refund|price|",
    "parcel|late|again",
    "|",
    "",
    None,
    "unheard|Battery|straße|good|",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table except the brand list, lexicon and ASCII map."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_text():
        words = [choice(NAMES), choice(NAMES[5:])] + rng.choices(
            WORDS, range(len(WORDS), 0, -1), k=rng.randrange(12)
        )
        rng.shuffle(words)
        return choice([" ", " ", ", ", "\r\n"]).join(words)

    def random_post_id(upper_bound):
        return choice([7, rng.randrange(upper_bound), rng.randrange(upper_bound)])

    def random_count():
        return choice([None, 0, 0, 1, 5, 5, 900, -2])

    def random_score():
        return choice(
            [None, 0.0, 0.25, -0.25, 0.05, -0.15, 0.35, round(rng.uniform(-1, 1), 4)]
        )

    def random_author_id():
        return choice([None, 1, 1, rng.randrange(40), rng.randrange(40)])

    def random_body():
        if rng.random() < 0.08:
            return choice(
                INVALID_BODIES + [make_post_json() + " x", f"[{make_post_json()}]"]
            )
        quote = {
            "id_str": choice(
                [str(random_post_id(700)), str(random_post_id(700)), "x1"]
            ),
            "text": choice([None, "so true", random_text()]),
        }
        user = {
            "id_str": choice(["5", "6", "-1", None, "9" * 20]),
            "location": choice(LOCATIONS),
        }
        return make_post_json(
            text=choice(
                [
                    random_text(),
                    random_text(),
                    random_text(),
                    random_text(),
                    "look at this",
                    "look",
                    "",
                    None,
                ]
            ),
            id_str=choice(
                [str(random_post_id(700))] * 30 + ["", "1e3", "12\n", "9" * 19, None]
            ),
            created_at=choice(TIMES),
            lang=choice(["en"] * 6 + ["EN", "fr", None]),
            user=choice([user] * 20 + [{}, None, "someone", ABSENT]),
            quoted_status=choice([quote, quote, quote, None, ABSENT]),
            retweet_count=choice(
                [random_count(), random_count(), "100+", "3", 1.5, 2**63]
            ),
            favorite_count=choice([random_count(), ABSENT, [1]]),
        )

    def random_arrival_time():
        return NOON + timedelta(
            seconds=choice(
                [0, 30, 30.0005, 1800, 3599.999999, rng.randrange(-4000, 9000)]
            )
        )

    def make_post_row(brand):
        day = DAY - timedelta(days=choice([0, 0, 1, 9, 9, rng.randrange(30)]))
        text = choice([random_text()] * 12 + [None, "", 'it\'s \\ "quoted" '])
        other_fields = (
            random_score(),
            random_count(),
            random_count(),
            random_author_id(),
            choice(LOCATIONS),
            choice([None, random_arrival_time(), random_arrival_time()]),
        )
        return (random_post_id(500), brand, text, choice(RESULTS), day, *other_fields)

    def make_clustered_row():
        topic = choice(
            ["0", "1", "1.0", "2", "2.9", "7"] * 3
            + [None, "", "n/a", "1.", "-1", "1\n", "1234567890"]
        )
        return (
            random_post_id(550),
            choice(STORED_BRANDS + ["Gone"]),
            topic,
            random_author_id(),
            random_count(),
            random_count(),
            random_score(),
        )

    posts = [make_post_row(choice(STORED_BRANDS)) for _ in range(700)]
    posts += (
        posts[:40]
        + [make_post_row("Just enough") for _ in range(62)]
        + [make_post_row("One short") for _ in range(61)]
    )
    posts += [(600, "Wordless", choice([None, "a b"]), "pos", DAY) + (None,) * 6] * 62
    posts += [(601, "All tied", "alpha beta gamma delta", None, DAY) + (None,) * 6] * 62
    posts += [(602, "Two words", "alpha alpha beta", "neu", DAY) + (None,) * 6] * 62
    out_of_lexicon_texts = ["superb", "Superb but bad", "good good superb"]
    posts += [
        (603, "Adored", choice(out_of_lexicon_texts), "pos", DAY, choice([0.8, 0.9]))
        + (None,) * 5
        for _ in range(40)
    ]
    requested_brands = STORED_BRANDS + ["acme", " Acme", "x' OR '1'='1", "Zed", None]
    tables = {
        "feed_lines": [
            (line_id, random_body(), random_arrival_time()) for line_id in range(300)
        ],
        "messages": [
            (msg_id, None, random_body(), random_arrival_time())
            for msg_id in rng.sample(range(5000), 900)
        ],
        "posts": posts,
        "neg_posts": [make_clustered_row() for _ in range(200)],
        "neu_posts": [make_clustered_row() for _ in range(100)],
        "pos_posts": [make_clustered_row() for _ in range(30)],
        "cluster_topics": [
            (
                choice(STORED_BRANDS + ["Gone"]),
                choice(RESULTS[:4]),
                rng.randrange(4),
                choice(WORD_LISTS),
            )
            for _ in range(70)
        ],
        "report_requests": [
            (
                request_id,
                choice(requested_brands),
                choice(FORM_DATES),
                choice(FORM_DATES),
            )
            for request_id in range(400)
        ],
    }
    deleted_ids = [
        *map(str, range(20, 400, 9)),
        "20",
        "0021",
        "99999",
        22,
        "23 ",
        "9" * 20,
        None,
    ]
    delete_notices = [
        *map(make_delete_notice, deleted_ids),
        make_delete_notice("24") + " x",
        f"[{make_delete_notice('25')}]",
    ]
    tables["messages"] += [
        (msg_id, None, notice, random_arrival_time())
        for msg_id, notice in enumerate(delete_notices, 5000)
    ]
    return tables
