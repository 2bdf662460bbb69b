"""A small table of addresses labelled by hand, from which the address model learns.

Hosts are invented; the words in them are those that such sites use.
"""

# Each example also counts with these in front of its host.
SUBDOMAINS = ["", "www.", "m.", "blog."]

BLOCK = """
casino-royal.test/slots/12  best-casino.test/en/play  online-casino-bonus.test/  mega-casino.test/de/4
sports-bets.test/odds  bets-today.test/en/77  free-betting-tips.test/fr/3  poker-bets.test/es/12.html
win-cash-now.test/claim  win-prizes.test/en/1  you-win-big.test/index.html  jackpot-winner.test/play
free-gifts-now.test/get  free-money.test/en/5  free-followers.test/buy  free-pills.test/order
ads-server.test/click/99  ads-network.test/en/7  popup-ads.test/banner  adserver-cdn.test/ad.html
click-track.test/r/123  track-pixel.test/en/8  email-track.test/open  user-tracker.test/t/4
spam-links.test/page/9  seo-spam.test/en/66  spam-blog.test/de/10  comment-spam.test/es/2
link-farm.test/en/12  content-farm.test/article/55  click-farm.test/fr/8  linkfarm-seo.test/
cheap-pills.test/viagra  pharmacy-pills.test/en/44  diet-pills.test/buy-now  replica-watches.test/shop
payday-loans.test/apply  fast-loans.test/en/9  crypto-doubler.test/invest  get-rich-quick.test/de/1
porn-tube.test/video/1  xxx-cams.test/en/6  adult-dating.test/fr/17  hot-singles.test/chat
warez-download.test/crack  keygen-crack.test/en/31  torrent-movies.test/free  phishing-login.test/verify
"""

ALLOW = """
cityhistory.test/en/104  oldmaps.test/fr/88  gardenbook.test/spring/roses  weatherlab.test/de/15
library.test/catalogue/7  museum.test/en/exhibits  university.test/physics/notes  school.test/es/lessons
northnews.test/2024/05/council  dailyherald.test/en/511  radio.test/fr/programme  magazine.test/de/essay
cooking.test/recipes/bread.html  bakery.test/en/3  teahouse.test/menu  kitchen.test/es/soups
mountains.test/trails/20  rivers.test/en/42  birds.test/fr/heron  forestry.test/de/oak.html
codedocs.test/manual/install  opensource.test/en/faq  algorithms.test/graphs  mathematics.test/de/proof
hospital.test/en/visitors  health.test/fr/vaccines  dentist.test/opening-hours  nursing.test/es/12
parliament.test/acts/1998  court.test/en/rulings/6  townhall.test/de/forms  statistics.test/fr/census
poetry.test/en/sonnets  theatre.test/fr/season  orchestra.test/concerts  novels.test/de/chapter/4
astronomy.test/planets/mars  geology.test/en/rocks  chemistry.test/es/table  ocean.test/fr/tides.html
thenation.test/en/801  theothernews.test/en/17030  education.test/fr/2209  thestation.test/de/954
thinkers.test/es/61.html  another-thing.test/en/7  leatherwork.test/fr/40  weather-there.test/de/3301
theweather.test/en/2042  thirdreader.test/es/19/  northern.test/de/530  thread.test/en/61000
tradition.test/fr/8.html  nutrition.test/en/12/  therapist.test/de/77  thinking.test/es/10450
hearing.test/en/318  theatrehere.test/fr/96  thatandthis.test/en/4410  anthem.test/de/23.html
breathing.test/en/5/  motherhood.test/fr/650  bathhouse.test/es/31  together.test/de/90210
railway.test/timetable  harbour.test/en/ferries  bicycle.test/de/repair  travel.test/es/lisbon
"""
