"""Default lookup tables for jobs that are not given custom ones. Each has the schema of the corresponding input."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import SENTIMENT_LEXICON, THEME_TAXONOMY, WORD_FORMS
from starsift.sources.files import create_literal_table

# The standard banking themes as (name, description, keywords), in tie-breaking order.
BANKING_THEMES = (
    (
        "Account Access Issues",
        "Signing in and proving who you are",
        [
            "login",
            "password",
            "account",
            "locked",
            "verification",
            "access",
            "sign in",
            "log in",
            "authentication",
            "security",
            "blocked",
            "unlock",
            "credentials",
            "two factor",
            "2fa",
        ],
    ),
    (
        "Transaction Performance",
        "How quickly and surely money moves",
        [
            "slow",
            "transfer",
            "payment",
            "failed",
            "processing",
            "transaction",
            "delay",
            "instant",
            "quick",
            "speed",
            "wait",
            "time",
            "process",
            "complete",
            "pending",
            "declined",
            "rejected",
            "successful",
            "immediate",
        ],
    ),
    (
        "User Interface & Experience",
        "How the app looks and how easy it is to get around",
        [
            "ui",
            "interface",
            "navigation",
            "easy",
            "confusing",
            "design",
            "layout",
            "user friendly",
            "intuitive",
            "complicated",
            "simple",
            "clean",
            "modern",
            "outdated",
            "appearance",
            "menu",
            "button",
            "screen",
            "display",
            "visual",
        ],
    ),
    (
        "Customer Support",
        "Reaching the bank's staff and the help they give",
        [
            "support",
            "service",
            "help",
            "response",
            "staff",
            "customer",
            "assistance",
            "agent",
            "representative",
            "call",
            "email",
            "chat",
            "hotline",
            "contact",
            "resolve",
            "friendly",
            "professional",
            "rude",
            "unhelpful",
            "excellent",
        ],
    ),
    (
        "App Reliability & Bugs",
        "Crashes, faults and the releases that cause or cure them",
        [
            "crash",
            "bug",
            "error",
            "freeze",
            "glitch",
            "reliable",
            "stable",
            "unstable",
            "close",
            "restart",
            "hang",
            "lag",
            "jerk",
            "not working",
            "malfunction",
            "technical",
            "issue",
            "problem",
            "fix",
            "update",
        ],
    ),
    (
        "Mobile Banking Features",
        "What the app can do on a phone",
        [
            "mobile",
            "app",
            "feature",
            "function",
            "capability",
            "notification",
            "alert",
            "push",
            "message",
            "reminder",
            "biometric",
            "fingerprint",
            "face id",
            "touch id",
            "scan",
            "qr",
            "mobile deposit",
            "remote",
            "online",
            "digital",
        ],
    ),
    (
        "Security & Privacy",
        "Keeping money and personal data safe",
        [
            "security",
            "privacy",
            "safe",
            "secure",
            "hack",
            "data",
            "personal",
            "information",
            "protection",
            "breach",
            "encryption",
            "fraud",
            "scam",
            "phishing",
            "trust",
            "confidential",
            "private",
            "leak",
            "expose",
            "theft",
        ],
    ),
    (
        "Fees & Charges",
        "What the bank's services cost",
        [
            "fee",
            "charge",
            "cost",
            "price",
            "expensive",
            "free",
            "no fee",
            "zero fee",
            "minimum",
            "balance",
            "maintenance",
            "service charge",
            "transaction fee",
            "atm",
            "overdraft",
            "interest",
            "rate",
            "costly",
            "affordable",
        ],
    ),
)

# A small sentiment lexicon for app reviews: words keyed by polarity, intensifiers keyed by factor, and negations.
SENTIMENT_WORDS = {
    1.0: "amazing awesome best brilliant excellent fantastic outstanding perfect superb wonderful",
    0.7: "convenient good great happy helpful impressive love lovely nice pleasant recommend reliable satisfied",
    0.4: "better clear easy efficient fast friendly handy quick safe secure simple smooth stable thanks useful",
    -0.4: "complicated confusing delayed difficult expensive laggy late outdated slow stuck unstable weak wrong",
    -0.7: "annoying bad broken buggy crashes disappointed disappointing failed frustrating poor rude unreliable worse",
    -1.0: "awful disgusting dreadful hate horrible pathetic scam terrible unusable useless worst",
}
INTENSIFIERS = {
    1.5: "absolutely completely extremely totally",
    1.25: "really so too very",
    0.6: "slightly somewhat",
}
# "t" covers contractions such as "isn't" and "doesn't", which the tokenizer splits at the apostrophe.
NEGATIONS = "cannot hardly never no not t"


def banking_taxonomy(spark: SparkSession) -> DataFrame:
    """Return the default taxonomy of eight banking themes."""
    rows = [
        (name, order, description, keywords)
        for order, (name, description, keywords) in enumerate(BANKING_THEMES)
    ]
    return create_literal_table(spark, rows, THEME_TAXONOMY)


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Return the default lexicon of about a hundred common sentiment words, intensifiers and negations."""
    rows = [
        (word, polarity, None, False)
        for polarity, words in SENTIMENT_WORDS.items()
        for word in words.split()
    ]
    rows += [
        (word, None, factor, False)
        for factor, words in INTENSIFIERS.items()
        for word in words.split()
    ]
    rows += [(word, None, None, True) for word in NEGATIONS.split()]
    return create_literal_table(spark, rows, SENTIMENT_LEXICON)


def english_word_forms(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words as a word forms table with no lemmas."""
    rows = [
        (word, None, True) for word in StopWordsRemover.loadDefaultStopWords("english")
    ]
    return create_literal_table(spark, rows, WORD_FORMS)
