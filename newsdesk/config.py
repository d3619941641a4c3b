"""Parameters of the bundled example run.

Each job takes its parameters explicitly; the ``*_job`` entry points fall back
to these values, which describe the example tables: reports for 1 July 2022
(keyword reports), 30 June 2022 (company reports), 15 June 2022 (daily
article feed and daily ingest) and backfills over 2021-2022.
"""

import datetime as dt

KEYWORD_REPORT_DAY = dt.date(2022, 7, 1)
COMPANY_REPORT_DAY = dt.date(2022, 6, 30)
ARTICLE_FEED_DAY = dt.date(2022, 6, 15)
INGEST_FILE_DAY = dt.date(2022, 6, 15)

SPAN_FIRST_DAY = dt.date(2021, 1, 1)
SPAN_LAST_DAY = dt.date(2022, 12, 31)

# Title patterns (SQL LIKE; brackets are literal) and publishers that the
# cleansing job removes: obituaries, personnel notices, photo and weather
# items, columns, editorials, market wraps, breaking-news flashes, horoscopes
# and notice boards; and two health-advertorial publishers.
EXCLUDED_TITLE_PATTERNS = (
    "%[부고]%", "%[인사]%", "%[포토]%", "%[%날씨%]%", "%[%칼럼%]%", "%[사설]%", "%[%마감%]%",
    "%[%시황%]%", "%【속보】%", "%오늘의 운세%", "%[게시판]%",
)
EXCLUDED_PUBLISHERS = ("건강누리신문", "바른의학일보")

# Words never proposed as keywords: the reporter's title, "news", morning and
# afternoon, and the most frequent place names.
KEYWORD_STOP_WORDS = ("기자", "뉴스", "오전", "오후", "서울", "한국")

# Corp codes dropped from the company master as relisting duplicates.
EXCLUDED_CORP_CODES: tuple[str, ...] = ()

SAMPLE_SEED = "0"
