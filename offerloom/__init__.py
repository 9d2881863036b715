"""Personalised offers for new registrations: Spark training, serving and store maintenance."""

__version__ = "0.1.0"
