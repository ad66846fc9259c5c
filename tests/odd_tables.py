"""Small raw input tables with edge-case values, tied timestamps, duplicate rows and hot keys.

All data is synthetic, including the usernames, passwords and malformed text.
"""

import json
from datetime import datetime, timedelta
from html import escape
from random import Random

PASSWORD = "made-up-pass-7431"

BOARD = "https://www.jobboard.example"
CANDIDATES = ["ada", "ada", "ada", "bo", "cy", "di", "unknown", "Ada", "absent"]
RUNS = ["hot", "hot", "hot", "r1", "r2", "r3", ""]
KEYWORDS = ["AI", "AI", "ai", "Data Engineer", "データ", "C++ "]
SEARCH_LOCATIONS = [
    "10001",
    "10001",
    "560001",
    "Austin, TX 78701",
    " Remote\xa0",
    "x12345",
    "Unknown",
]
TITLES = [
    *(
        "AI Engineer",
        "Senior AI Engineer II",
        "Maintainer",
        "x.ai Designer",
        "C++ dev",
        "C++x",
    ),
    *(
        "Data Engineer",
        "Big_Data Engineer",
        "éAI lead",
        "データ 技術者",
        "(AI)",
        "Applied Science",
    ),
    *("　Data Engineer\t", 'Say "hi", \\ now', "Unknown", ""),
]
COMPANIES = [
    "Acme",
    " Acme ",
    "Société Ünique",
    "Unknown",
    "Israel Staffing",
    "A\nB",
    "",
    None,
]
LOCATIONS = [
    *(
        "Austin, TX",
        "Chicago, IL",
        "Indianapolis, IN",
        "Pune, MH, India",
        "Lausanne",
        "Austin,",
    ),
    *("Remote 90210", "a_12345 54321", "Unknown", "\xa0", "", None),
]
LINKS = [
    "https://Acme.ApplyHub.example/j/1",
    " \thttps://user@jobboard.example:8/login",
    "//staffport.test",
    "https://acme.example/?via=hiredesk.example",
    "https://t.example/o?url=&url=https%3A%2F%2Fu.example%2F%3Furl%3Dhttps%253A%252F%252Fv.example",
    "https://t.example/#?url=elsewhere",
    f"{BOARD}/redir/redirect?x=1&url=https%3A%2F%2Fx.example%2Fa%2520b%2Bc+d#top",
    f"{BOARD}/redir/redirect?url=",
    f"{BOARD}/jobs/view/5",
    *("no link", " ", "", None),
]
MESSAGES = [
    *(
        "Invalid Session id",
        "INVALID_SESSION_RESTART",
        "retry_failed\n  then disconnected",
    ),
    *("😀" * 300, "step=x message=y", " ", "", None),
]
EVENTS = [
    *(
        "run_started",
        "page_visited",
        "scroll_attempt",
        "job_found",
        "job_saved",
        "job_failed",
    ),
    *(
        "skipped_duplicate",
        "skipped_easy_apply",
        "retry",
        "retry",
        "retry",
        "attempted",
    ),
    *("submitted", "skipped", "failed", "Failed", "", None),
]
RUN_TIMES = [
    *(
        "2025-01-31 00:00:00",
        "2025-01-31 00:00:00.000001",
        "2025-01-30 23:59:59.5",
        "2025-02-01",
    ),
    *(
        "2025-02-30 00:00:00",
        "2025-02-01T00:00:00",
        " 2025-02-01 00:00:00",
        "2025-02-01 24:00:00",
    ),
    *("2024-03-10 02:30:00", "2025-02-01 00:00:00\n", "2025-02-01 00:00:00", "", None),
]
LOG_LINES = [
    "2025-02-01 10:00:00 INFO    message=plain",
    "2025-02-02 10:00:00 ERROR job_id=7 step=save exception_type=Gone message= step=x message=y ",
    "2025-03-09 02:30:00 CRITICAL event=é message=",
    "2025-02-30 10:00:00 INFO    message=impossible day",
    "2025-02-01 10:00:00 INFO    event=a step=b message=fields out of order",
    "2025-02-01 10:00:00 NOTICE  message=unknown level",
    *("Traceback (most recent call last):", "  File 'x'", "2025-02-01 10:0", "", None),
]
JSON_VALUES = [
    "90210,10001",
    "a, ,b ",
    " , ",
    "",
    0,
    10001,
    1.5,
    None,
    [],
    ["x", None, 7, ""],
]


class _RowFactory(Random):
    def one(self, *values):
        return self.choice(values)

    def some(self, values: list, max_size: int = 3) -> list | None:
        return self.one(None, *(self.choices(values, k=k) for k in range(max_size + 1)))

    def time(self, start: datetime = datetime(2025, 1, 31), days: int = 13) -> datetime:
        """Return a random timestamp on a coarse grid, so ties and whole-day gaps are common."""
        jitter = timedelta(seconds=self.one(0, 0, 0, 0.000001, 30, 60, 90, 120.5))
        return start + timedelta(hours=12 * self.randrange(2 * days)) + jitter

    def job_id(self) -> str:
        return self.one("7", str(self.randrange(200)), f"0{self.randrange(60)}")

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Duplicate 10% of the rows and add skew by repeating one row to fill about a third of the table."""
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def card(self, card_id: int) -> dict:
        job_id, seen_at = self.job_id(), self.time()
        lines = [self.choice(TITLES), self.choice(COMPANIES), self.choice(LOCATIONS)]
        badge = self.one(
            "Easy Apply", "Promoted", "3 weeks ago", "2 days ago", " ", None
        )
        lines.insert(self.randrange(4), badge)
        text = "\n".join(line for line in lines if line is not None)
        links = [
            f"/view/x/view/{job_id}/",
            f"/a-9?currentJobId={job_id}",
            f"/a-b-{job_id}?c-1",
        ]
        button = {"href": self.choice(LINKS), "opened_url": self.choice(LINKS)}
        return {
            "card_id": card_id,
            "run_id": self.choice(RUNS),
            "candidate_id": self.choice(CANDIDATES),
            "keyword": self.choice(KEYWORDS),
            "search_location": self.choice(SEARCH_LOCATIONS),
            "distance": self.one(-1, 5, 10, 25, 50),
            "page_id": self.randrange(60),
            "page_start": self.one(0, 25, 975),
            "pos": self.one(0, 1, 24),
            "seen_at": seen_at,
            "landed_at": seen_at + timedelta(hours=self.one(0, 0, 1, 1.001, 96)),
            "attr_id": self.one(job_id, job_id, job_id, f"{job_id}\n", "٣", "", None),
            "hrefs": self.some([*links, "/company/a-1/", "", None]),
            "card_text": self.one(*[text] * 12, "Staffing", "", None),
            "company_text": self.choice(COMPANIES),
            "location_text": self.choice(LOCATIONS),
            "apply_button": self.one(button, button, dict.fromkeys(button), None),
        } | self.one({}, {}, HOT_SEARCH_KEY)

    def html(self) -> str:
        def make_card() -> str:
            job_id = self.job_id()
            title = escape(self.choice(TITLES))
            return self.one(
                f"<DIV data-job-id={job_id}><b>{title}</b><br>Easy Apply"
                "<div class='x card-employer'>A &amp; B<i>&nbsp;</i></div></DIV>",
                f'<div class="guest-card" data-href="/r-{job_id}?a=1&amp;b=>"><h3>{title}</h3>'
                '<a href="">x</a><span class=place-name> Pune, India <p>1 day ago</div>',
                '<div class="result-card" data-job-id=""><h4 class="employer-name"></h4></div>',
                '<div class="result-cards Result-card">not a card</div>',
                '<!-- <div class="result-card">old</div> -->',
                "<script>let row = '<div data-job-id=\"1\">'</script>",
            )

        def make_fieldset() -> str:
            legend = self.one("Job TITLE", "Job type", "Sector")
            texts = self.choices([*TITLES, "Full-time", "x.AI AI", "Contractor"], k=4)
            labels = "".join(
                f"<label><input> {escape(text)}<br>AI</label>" for text in texts
            )
            return f"<fieldset><legend>{legend}</legend>{labels}</fieldset>"

        head = self.one("<title> Jobs &middot; Board </title>", "<title></title>", "")
        form = "".join(make_fieldset() for _ in range(self.randrange(4)))
        cards = "".join(make_card() for _ in range(self.randrange(7)))
        note = self.one("", "", "", "", "<p id=note>No matching jobs found</p>")
        page = f"<!DOCTYPE html><html><head>{head}</head><body>{form}<ul>{cards}</ul>{note}"
        return self.one(
            page + "</body></html>", page[: page.rfind("</div>")], page, page, ""
        )

    def page(self, page_id: int) -> dict:
        return {
            "page_id": page_id,
            "run_id": self.choice(RUNS),
            "candidate_id": self.choice(CANDIDATES),
            "keyword": self.choice(KEYWORDS),
            "fetched_at": self.time(days=2),
            "url": self.one(
                "/?f_TPR=r1", "/?f_T=&f_T=1%2C2#x", "/?a&f_JT=F&f_T=3", "/", None
            ),
            "html": self.one(self.html(), self.html(), self.html(), None),
            "scroll_heights": self.some(self.one([0, None], [9, 9, 9, 9, 5, None]), 12),
            "card_counts": self.one(self.some([0, 3, 3, 25, None], 6), [1, 2] * 11),
        } | self.one({}, HOT_SEARCH_KEY)

    def detail_page(self, detail_id: int) -> dict:
        def make_buttons() -> str:
            link = self.choice(LINKS)
            href = "" if link is None else f' href="{escape(link)}"'
            variants = (
                f"<div class=apply><a{href}>Apply</a></div>",
                f"<a role=apply{href}></a>",
            )
            return "".join(
                self.choices(
                    [*variants, f"<!-- {variants[0]} -->"], k=self.randrange(3)
                )
            )

        panes = [
            f"<aside id=pane>{make_buttons()}</aside>{make_buttons()}"
            for _ in range(self.randrange(3))
        ]
        return {
            "detail_id": detail_id,
            "run_id": self.choice(RUNS),
            "job_id": self.job_id(),
            "fetched_at": self.time(),
            "is_easy_apply": self.one(True, False, False, None),
            "html": self.one(
                *[f"<body>{make_buttons()}{''.join(panes)}"] * 9, "", None
            ),
            "opened_url": self.choice(LINKS),
        }

    def lock(self, lock_id: int) -> dict:
        locked_at = datetime(2025, 1, 31) - timedelta(hours=self.one(0, 6, 6.001, 99))
        return {
            "lock_id": lock_id,
            "schedule_id": self.randrange(99),
            "run_id": self.one("hot", f"tick{lock_id}"),
            "locked_at": locked_at,
            "unlocked_at": self.one(locked_at, None, None),
        }

    def config(self, config_id: int) -> dict:
        settings = {
            "distance_miles": self.one(0, 25, 500, None),
            "default_location": self.one(" Remote ", "", None),
            "search_timespan": self.one("7 Days", " 24h", "r3600", "", None),
            "default_keywords": self.one("AI,\xa0SQL , ,", " , ", None),
            "blacklist_words": self.one(" Staffing ,SR,,", "SOCIÉTÉ,a b", "", None),
            "jobs_per_location_limit": self.one(0, 2, 9, None),
            "total_run_limit": self.one(-1, 1, 6, None),
            "distance_buckets": self.some([50, 5, 5, 0, None]),
            "dry_run": self.one(True, False, None),
        }
        filters = [
            "AI",
            "ai",
            "C++",
            "data engineer",
            "Engineer ",
            " AI",
            "データ",
            ".ai",
            "",
            None,
        ]
        return {
            "config_id": config_id,
            "workflow_id": self.randrange(4),
            "candidate_id": self.one("ada", "bo", "cy", "di", "ed", " ", None),
            "name": self.one(" Ada ", None),
            "username": self.one("ada@mail.example", "\t", None),
            "password": self.one(PASSWORD, "*****", " ", "", None),
            "keywords": self.some([*KEYWORDS, " ", "", None]),
            "title_filters": self.some(filters, 5),
            "job_type_filters": self.some([" full-TIME ", "Contract", "AI", None]),
            "locations": self.some([*SEARCH_LOCATIONS, " ", "", None]),
            "distance_miles": self.one(0, -5, 3, 100, 101, None),
            "run_extract": self.one(True, True, False, None),
            "settings": self.one(settings, settings, settings, None),
        }

    def cached_candidate(self, candidate_id: str) -> dict:
        return {
            "candidate_id": candidate_id,
            "name": self.one("Old Name", None),
            "email": self.one("old@mail.example", None),
            "created_at": self.one(self.time(datetime(2024, 1, 1)), None),
            "zipcode": self.one("10001", "10001", "", None),
            "username": self.one("old", "", None),
            "password": self.one(PASSWORD, "*****", None),
        }

    def api_record(self, nested: bool = False) -> dict:
        texts = ["Some One", " ", "", 0, 12, None]
        fields = {
            **dict.fromkeys(
                ["candidate_id", "id"], ["ada", "new", "", 0, 12, "12", None]
            ),
            **dict.fromkeys(["full_name", "name", "email", "username"], texts),
            **dict.fromkeys(["zip_code", "zipcode"], JSON_VALUES[:-2]),
            **dict.fromkeys(
                ["zipcodes", "locations", "keywords", "skills"], JSON_VALUES
            ),
            "password": [PASSWORD],
            "run_extract": [True, False, 0, 1, "0", None],
            "candidate": [None] if nested else [self.api_record(nested=True), None],
        }
        return {
            name: self.choice(values)
            for name, values in fields.items()
            if self.random() < 0.5
        }

    def response(self, response_id: int) -> dict:
        endpoint = self.one("candidates/", "candidate/marketing/", "schedules/due")

        def make_record() -> dict:
            if endpoint != "schedules/due":
                return self.api_record()
            return self.schedule(0) | {"id": self.one(1, "2", 900, 901, "x", None)}

        items = [
            self.one(*[make_record()] * 5, None, 3, "{}", [{}])
            for _ in range(self.randrange(7))
        ]
        body = json.dumps(
            self.one(items, items, {"data": items}, {"schedules": items, "data": {}})
        )
        return {
            "response_id": response_id,
            "fetched_at": self.time(days=2),
            "endpoint": endpoint,
            "status_code": self.one(*[200] * 9, 500, None),
            "content_type": self.one(
                *["Application/JSON; charset=utf-8"] * 9, "text/html", None
            ),
            "body": self.one(
                *[body] * 9, f"\n {body} ", body[:-1], body + "]", "<p>", "", None
            ),
        }

    def schedule(self, schedule_id: int) -> dict:
        return {
            "schedule_id": schedule_id,
            "workflow_id": self.one(self.randrange(4), self.randrange(60), None),
            "frequency": self.one("daily", "weekly", "monthly", "Monthly", None),
            "interval_value": self.one(1, 0, -2, 13, 2**31 - 1, -(2**31), None),
            "next_run_at": self.choice(RUN_TIMES),
            "last_run_at": self.choice(RUN_TIMES),
            "is_running": self.one(0, 0, 1, 2, None),
        }

    def saved_job(self, index: int) -> dict:
        job_id = self.one(
            str(index), str(index), "11", f"0{self.randrange(9)}", " ", "", None
        )
        return {
            "id": str(index) if job_id == str(index) else f"old-{index}",
            "job_id": job_id,
            "url": self.one(f"{BOARD}/jobs/view/{index}", "", None),
            "apply_url": self.one(
                self.choice(LINKS), f"https://a.example/{self.randrange(40)} "
            ),
            "title": self.one(*TITLES, None),
            "company": self.choice(COMPANIES),
            "location": self.choice(LOCATIONS),
            "zipcode": self.one(
                "00501", " 90210 ", "560001", "India", "ab cd", "", None
            ),
            "date_extracted": self.one(
                *[self.time(datetime(2025, 1, 24), 7)] * 6, None
            ),
            "candidate_id": self.one(*CANDIDATES, None),
            "is_easy_apply": self.one(True, False, False, None),
        }

    def position(self, index: int) -> dict:
        return {
            "source": "board" if index % 2 else "other",
            "source_uid": str(index // 2 * 3),
            "title": self.one(*TITLES, None),
            "company_name": self.choice(COMPANIES),
            "status": self.one("open", "closed", None),
            "created_at": self.one(datetime(2024, 3, 10, 2, 30), None),
        }

    def event(self, event_id: int) -> dict:
        terminal_event = self.one("run_ok", "run_interrupted", "run_error")
        return {
            "event_id": event_id,
            "run_id": self.one(*RUNS, f"short{self.randrange(20)}"),
            "candidate_id": self.choice(CANDIDATES),
            "schedule_id": self.one(1, 2, 999, None),
            "ts": self.time(days=2),
            "level": self.one("ERROR", "ERROR", "error", "WARNING", "INFO", "CRITICAL"),
            "step": self.one("apply", "apply", "save", "unknown", " ", "", None),
            "event": self.one(*EVENTS, terminal_event, terminal_event),
            "job_id": self.one("7", "", None),
            "exception_type": self.one("Gone", "", None),
            "message": self.choice(MESSAGES),
        }

    def log_line(self, line_id: int) -> dict:
        log_file = self.one("hot.log", f"{self.randrange(6)}.log")
        return {
            "line_id": line_id,
            "log_file": log_file,
            "line": self.choice(LOG_LINES),
        }

    def attempt(self, attempt_id: int) -> dict:
        fields = [
            {"question": question, "answer": answer}
            for question in ("Visa?", "Visa?", "visa? ", "", None)
            for answer in ("yes", "no", "", None)
        ]
        titles = [
            "(3) Dev | Acme | Board",
            "(12) Dev | (Ünique)\nx",
            "… | ",
            "Dev|Acme",
            "",
            None,
        ]
        return {
            "attempt_id": attempt_id,
            "run_id": self.choice(RUNS),
            "candidate_id": self.one(*CANDIDATES, None),
            "attempted_at": self.time(),
            "job_id": self.one(self.job_id(), "7", "", None),
            "page_title": self.choice(titles),
            "button_text": self.one("Easy Apply", "", None),
            "succeeded": self.one(True, True, False, None),
            "proxy_used": self.one("proxy-a", None),
            "answers": self.some([*fields, None], 4),
        }


HOT_SEARCH_KEY = {
    "run_id": "hot",
    "candidate_id": "ada",
    "keyword": "AI",
    "search_location": "10001",
}

# Config for the candidate in HOT_SEARCH_KEY, with limits low enough to be reached.
HOT_CANDIDATE_CONFIG = {
    "config_id": -1,
    "workflow_id": 77,
    "candidate_id": "ada",
    "title_filters": ["engineer", "AI", "C++", "データ"],
    "job_type_filters": ["full-time", "AI"],
    "run_extract": True,
    "settings": {
        "blacklist_words": "SR",
        "jobs_per_location_limit": 5,
        "total_run_limit": 6,
    },
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    return {
        "job_cards": factory.with_copies([factory.card(n) for n in range(900)]),
        "result_pages": factory.with_copies([factory.page(n) for n in range(70)]),
        "candidate_configs": [
            *(factory.config(n) for n in range(30)),
            HOT_CANDIDATE_CONFIG,
        ],
        "candidate_cache": [
            factory.cached_candidate(n) for n in ("ada", "Ada", "bo", "12", "0", "")
        ],
        "api_responses": factory.with_copies([factory.response(n) for n in range(150)]),
        "schedules": [
            *(factory.schedule(n) for n in range(90)),
            {"schedule_id": 90, "workflow_id": HOT_CANDIDATE_CONFIG["workflow_id"]},
        ],
        "extracted_jobs": [factory.saved_job(n) for n in range(10, 160)],
        "job_positions": [factory.position(n) for n in range(80)],
        "run_events": factory.with_copies([factory.event(n) for n in range(500)]),
        "log_lines": factory.with_copies([factory.log_line(n) for n in range(200)]),
        "apply_attempts": factory.with_copies([factory.attempt(n) for n in range(250)]),
        "selector_rules": _make_rules(),
        "detail_pages": factory.with_copies(
            [factory.detail_page(n) for n in range(150)]
        ),
        "schedule_locks": factory.with_copies([factory.lock(n) for n in range(150)]),
    }


def _make_rules() -> list[dict]:
    columns = (
        "released_at",
        "name",
        "shape",
        "strategy",
        "primary_value",
        "fallback_value",
    )
    old_release = datetime(2025, 1, 1)
    new_release = datetime(2025, 1, 2)
    rules = [
        (new_release, "card", "pair", "class name", "result-card", "guest-card"),
        (old_release, "card", "single", "id", "replaced", None),
        (
            old_release,
            "company",
            "single",
            "class name",
            "card-employer",
            "employer-name",
        ),
        (new_release, "company", "list", "class name", "skipped", None),
        (old_release, "place", "pair", "class name", "twice", None),
        (old_release, "place", "pair", "class name", None, "place-name"),
        (old_release, "Nothing", "pair", "class name", None, None),
        (new_release, "note", "pair", "id", "note", None),
        (
            new_release,
            "legend",
            "pair",
            "xpath",
            "//*[@id='absent']",
            "//fieldset/legend",
        ),
        (new_release, "blank", "pair", None, None, ""),
        (old_release, "detail_pane", "list", "id", "old-pane", None),
        (new_release, "detail_pane", "list", "id", "pane", None),
        (
            new_release,
            "apply_link",
            "pair",
            "xpath",
            "//div[@class='apply']/a",
            "//*[@role='apply']",
        ),
    ]
    return [dict(zip(columns, rule), rule_id=index) for index, rule in enumerate(rules)]
