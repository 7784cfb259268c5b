"""shoptide: a Spark-native real-time e-commerce warehouse.

Behaviour logs and database change messages arrive on topics.  The library
cleans and splits logs, repairs new-visitor flags, finds daily unique visits
and bounces, routes database changes to fact topics and dimension tables by a
rule table, keeps dimension tables up to date, and joins orders with their
lines and dimensions into wide rows.  Every operator is a DataFrame-to-DataFrame
function that Catalyst plans; the streaming jobs reuse the same functions.
"""

__all__ = ["session"]
