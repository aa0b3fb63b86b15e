"""Bike-share logistics: fleet sizing, station capacity, rebalancing and van routing."""
