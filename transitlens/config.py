"""Constants of the stop feed: null tokens, white space, the city box and the Turkish issue texts."""

from __future__ import annotations

from dataclasses import dataclass, field

# Cell values that count as missing in the raw export (the NA spellings pandas recognises by default).
NA_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters removed by trimming: the Unicode White_Space set plus the separators U+001C to U+001F.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Name given to stops whose name is missing.
FILL_STOP_NAME = "Bilinmeyen Durak"

# Rejection reasons of quarantined rows.
REASON_MISSING_ID = "Durak ID alanı eksiktir."
REASON_BAD_ID = "Durak ID değeri sayısal tipe dönüştürülememiştir."

# Issue types of the quality log.
ISSUE_BAD_ID = "Eksik veya geçersiz durak ID"
ISSUE_MISSING_NAME = "Eksik durak adı"
ISSUE_MISSING_LAT = "Eksik enlem"
ISSUE_MISSING_LON = "Eksik boylam"
ISSUE_BAD_COORDINATE = "Geçersiz koordinat"
ISSUE_MISSING_ROUTES = "Eksik hat bilgisi"
ISSUE_BAD_ROUTE = "Parse edilemeyen hat değeri"

# Descriptions of the quality log, one per rule.
DESC_MISSING_NAME = "Durak adı alanı eksiktir."
DESC_MISSING_LAT = "Enlem bilgisi eksiktir."
DESC_MISSING_LON = "Boylam bilgisi eksiktir."
DESC_BAD_LAT = "Enlem değeri sayısal olarak dönüştürülememiş veya İzmir için makul aralığın dışında kalmıştır."
DESC_BAD_LON = "Boylam değeri sayısal olarak dönüştürülememiş veya İzmir için makul aralığın dışında kalmıştır."
DESC_MISSING_ROUTES = "Bu durak için herhangi bir hat bilgisi bulunmamaktadır."
DESC_BAD_ROUTE = "Hat değeri beklenen sayısal formata dönüştürülememiştir."

# Filter value of the issue browser that selects every issue type.
ALL_ISSUE_TYPES = "Tüm sorun türleri"

# Messages of the arrivals probe.
MSG_TIMEOUT = "10 saniye içinde yanıt alınamadı."
MSG_CONNECTION = "Servise bağlantı kurulamadı (ağ sorunu veya servis erişilemez durumda)."
MSG_JSON_DECODE = "Response JSON olarak parse edilemedi."


@dataclass(frozen=True)
class FeedConfig:
    """Tunable rules of the cleaning job; the defaults describe the city's stop export."""

    lat_min: float = 37.0
    lat_max: float = 40.0
    lon_min: float = 25.0
    lon_max: float = 29.0
    integer_digits: int = 2
    route_separator: str = "-"
    fill_name: str = FILL_STOP_NAME
    na_tokens: tuple[str, ...] = field(default=NA_TOKENS)


DEFAULT = FeedConfig()
