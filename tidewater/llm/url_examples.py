"""A small labelled table of made-up URLs: pages to block (1) and pages to keep (0)."""

from itertools import product

BLOCKED_SITES = (
    "online-casino", "casino-slots", "poker-bonus", "live-roulette", "lucky-jackpot",
    "free-viagra", "cheap-meds", "discount-pills", "miracle-diet", "payday-loans", "fast-credit",
    "replica-watches", "fake-designer", "win-prizes", "claim-reward", "seo-links", "buy-followers", "buy-backlinks",
    "adult-cams", "xxx-videos", "hot-singles", "porn-tube", "sexy-chat", "escort-girls",
    "crack-downloads", "warez-torrents", "serial-keygen",
)
# As many as the blocked ones, so that the model does not lean to either side.
KEPT_SITES = (
    "library", "museum", "university", "school-math", "weather", "blog.gardening", "docs.python-guide", "news.daily",
    "m.recipes", "wiki.history", "forum.cycling", "blog.adults-learn", "city-theatre", "town-hall", "www.railways",
    "bus-times", "river-walks", "mountain-huts", "bird-watching", "www.astronomy", "physics-notes", "chemistry",
    "blog.knitting", "woodwork", "pottery-class", "m.football", "chess-club",
)
# Both kinds of site occur with the same endings and paths, so that these do not decide.
DOMAINS = ("example.com", "example.net", "example.org")
PATHS = ("/", "/index.html", "/about", "/articles/2021/05")

#: (url, blocked) rows.
LABELLED_URLS = tuple(
    (f"https://{site}.{domain}{path}", blocked)
    for sites, blocked in ((BLOCKED_SITES, 1), (KEPT_SITES, 0))
    for site, domain, path in product(sites, DOMAINS, PATHS)
)
