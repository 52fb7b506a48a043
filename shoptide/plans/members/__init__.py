"""Jobs for non-purchase user activity: registrations, favourites and reviews."""
