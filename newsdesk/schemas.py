"""Explicit schemas of every stored dataset; nothing is ever inferred."""

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DateType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


NEWS_PAGES = _schema(("page_id", L), ("url", S), ("kind", S), ("http_status", I),
                     ("fetched_at", TS), ("html", S))

# Scraped rows as the daily files give them: the date is still text.
NEWS_ARTICLES = _schema(("article_title", S), ("url", S), ("article_text", S), ("press", S),
                        ("issue_date", S), ("src_file", S), ("scraped_at", TS))

ARTICLES = _schema(("article_title", S), ("url", S), ("article_text", S), ("press", S),
                   ("issue_date", D))

CLASSIFIED_ARTICLES = _schema(("article_title", S), ("url", S), ("article_text", S),
                              ("press", S), ("issue_date", D), ("industry_name", S))

# Words of the classified articles as a morphological tagger split them.
ARTICLE_TOKENS = _schema(("url", S), ("token_no", L), ("token", S), ("part_of_speech", S))

KEYWORD_ARTICLES = _schema(("article_title", S), ("url", S), ("article_text", S), ("press", S),
                           ("issue_date", D), ("industry_name", S), ("keyword", S),
                           ("written_at", TS))

ENTITY_RESPONSES = _schema(("article_url", S), ("requested_at", TS), ("response", S))

TRAINING_TEXTS = _schema(("news_text", S), ("induty_code", I))

CORP_REGISTRY = _schema(("corp_code", S), ("corp_name", S), ("stock_code", S),
                        ("modify_date", S))

COMPANY_PROFILES = _schema(("corp_code", S), ("fetched_at", TS), ("payload", S))

DAILY_QUOTES = _schema(("trade_date", D), ("stock_code", S), ("close_price", L), ("volume", L),
                       ("trade_value", L), ("market_cap", L), ("listed_shares", L))

TRADING_SESSIONS = _schema(("session_date", D), ("market", S))

MONTHLY_CAPS = _schema(("corp_name", S), ("industry_name", S), ("market_cap", T.DoubleType()),
                       ("reg_month", S))

TABLES = {
    "news_pages": NEWS_PAGES,
    "news_articles": NEWS_ARTICLES,
    "classified_articles": CLASSIFIED_ARTICLES,
    "article_tokens": ARTICLE_TOKENS,
    "keyword_articles": KEYWORD_ARTICLES,
    "entity_responses": ENTITY_RESPONSES,
    "training_texts": TRAINING_TEXTS,
    "corp_registry": CORP_REGISTRY,
    "company_profiles": COMPANY_PROFILES,
    "daily_quotes": DAILY_QUOTES,
    "trading_sessions": TRADING_SESSIONS,
    "monthly_caps": MONTHLY_CAPS,
}

# Company-profile response: only the fields later steps use are decoded.
PROFILE_PAYLOAD = _schema(("status", S), ("message", S), ("corp_name", S), ("stock_name", S),
                          ("stock_code", S), ("induty_code", S))

# Entity-recognition response: sentences holding named entities.  Sentences and
# entities stay text at first, so that each is decoded on its own.
ENTITY_PAYLOAD = T.StructType([
    T.StructField("result", T.LongType(), True),
    T.StructField("return_object", T.StructType([T.StructField("sentence", T.ArrayType(S), True)]), True),
])
ENTITY_SENTENCE = T.StructType([T.StructField("NE", T.ArrayType(S), True)])
ENTITY = _schema(("type", S), ("text", S))
