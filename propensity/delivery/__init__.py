"""Domain logic for the delivery study, implemented as DataFrame transformations.

The study predicts which local businesses offer delivery or takeout during a lockdown, based on
their attributes and their recent check-ins, tips and reviews.
"""
