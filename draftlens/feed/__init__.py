"""Incrementally apply the change feed of game inserts, updates and deletes without a full reload.

Each revision is a full snapshot of a game. The highest revision replaces all existing rows for that
game, so a revision with no complete rows deletes it. Messages may be duplicated or out of order.
"""
