"""Weekly reports on top products, with related search trends, news and fan board posts."""
