"""Incremental processing of the order and customer change data capture (CDC) feeds.

Each feed row is a full version of an order or account. The version with the latest change time
takes precedence, regardless of late or duplicate delivery.
"""
