"""Queries and checks over the observations store and its dimensions."""
