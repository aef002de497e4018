"""Configuration: analysis window, classification keywords, labels and gate limits.

All values are plain data so that a household (or a test) can replace them. The defaults are
the rules the ledger was designed around; keyword matching is a literal, case- and
width-sensitive substring test, so the lists below are used exactly as written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

WINDOW_START = "2025-09-01"
# Comparisons of versions take the loads up to this run as the old one.
CUTOFF_RUN = "run_20260331_2359"

# Kinds that are never real spend.
EXCLUDED_KINDS = (
    "internal_transfer", "card_payment", "investment", "emoney_transfer", "refund", "fee",
)

OTHER_CATEGORY = "その他"          # "other"
UNCLASSIFIED_CATEGORY = "未分類"   # "unclassified"

# Suggested top categories with the English column names used by the pivot report:
# living, food, transport, car, family, social, leisure, health, fixed costs, digital,
# investment, other, unclassified.
TOP_CATEGORIES = (
    ("living", "生活"), ("food", "食費"), ("transport", "交通"), ("car", "車"),
    ("family", "家族"), ("social", "交際"), ("leisure", "娯楽"), ("health", "健康"),
    ("fixed", "固定費"), ("digital", "デジタル"), ("investment", "投資"),
    ("other", "その他"), ("unclassified", "未分類"),
)


@dataclass(frozen=True)
class KeywordRule:
    """Category assigned when description or merchant text contains one of the keywords."""

    category: str
    description_keywords: tuple[str, ...]
    merchant_keywords: tuple[str, ...]


@dataclass(frozen=True)
class ClassificationRules:
    """Ordered keyword rules for categories and transaction kinds (first match wins)."""

    # Category keyword steps, in order: food, transport, fixed costs, health.
    category_rules: tuple[KeywordRule, ...] = (
        KeywordRule(
            "食費",
            ("スーパー", "コンビニ", "AEON", "イオン", "西友", "イトーヨーカドー", "まいばす", "マルエツ"),
            ("スーパー", "コンビニ", "AEON", "イオン", "西友", "イトーヨーカドー", "まいばす", "マルエツ"),
        ),
        KeywordRule(
            "交通",
            ("電車", "JR", "メトロ", "バス", "タクシー", "ETC", "高速"),
            ("JR", "メトロ", "バス", "タクシー", "ETC", "NEXCO"),
        ),
        KeywordRule(
            "固定費",
            ("電気", "ガス", "水道", "通信", "携帯", "家賃", "保険", "NHK", "サブスク"),
            ("東京電力", "東京ガス", "NTT", "KDDI", "SoftBank", "楽天モバイル"),
        ),
        KeywordRule(
            "健康",
            ("病院", "薬局", "クリニック", "歯科"),
            ("病院", "薬局", "クリニック", "歯科"),
        ),
    )
    family_card_category: str = "家族"   # unmatched expense on a family card
    fallback_category: str = "生活"      # any other unmatched expense
    card_subcategory: str = "カード利用"   # card use
    bank_subcategory: str = "口座支出"     # account spend
    other_subcategory: str = "一般支出"    # general spend

    # Bank inflow description keywords: salary, bonus, deposit interest, interest received,
    # interest.
    income_keywords: tuple[str, ...] = ("給料振込", "賞与振込", "普通預金利息", "受取利子", "利子")
    # Household-specific payer texts that also mean income (none by default).
    extra_income_keywords: tuple[str, ...] = ()
    # Brokerage names, full-width and half-width kana.
    investment_keywords: tuple[str, ...] = ("楽天証券", "ﾗｸﾃﾝｼﾖｳｹﾝ")
    # Person-to-person transfers: a description starting with this prefix or containing a
    # keyword.
    transfer_prefix: str = "CT "
    transfer_keywords: tuple[str, ...] = ("ことら",)
    not_confident_reason: str = "rule_not_confident"
    p2p_reason: str = "person_to_person_transfer"

    # Income types by description keyword, first match: salary, bonus, interest.
    income_types: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("salary", ("給料振込",)),
        ("bonus", ("賞与振込",)),
        ("interest", ("普通預金利息", "受取利子", "利子")),
    )


@dataclass(frozen=True)
class GateLimits:
    """Thresholds of the acceptance gate."""

    window_start: str = WINDOW_START
    unclassified_share: float = 0.20
    review_volume: int = 20
    empty_review_ok: bool = False   # an empty review queue fails the volume check by default
    owner_minimum: int = 1
    spend_scale: float = 5_000_000.0


@dataclass(frozen=True)
class LedgerConfig:
    """Everything a batch needs besides the data."""

    window_start: str = WINDOW_START
    rules: ClassificationRules = field(default_factory=ClassificationRules)
    limits: GateLimits = field(default_factory=GateLimits)


DEFAULT_RULES = ClassificationRules()
DEFAULT_LIMITS = GateLimits()
DEFAULT_CONFIG = LedgerConfig()
