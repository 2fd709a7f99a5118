SELECT * FROM newest_careers
