"""DataFrame-to-DataFrame operators of the site: quotes, candles, rankings,
change feeds, competitions, integrity rules and browse reads."""
