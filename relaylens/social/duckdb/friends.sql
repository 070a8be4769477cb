-- The follow edges that are returned.
SELECT follower, followee FROM follow_edges INTERSECT SELECT followee, follower FROM follow_edges
